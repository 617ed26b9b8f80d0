"""The folder that the driver and all executors share, and what is cut off there.

Jobs that need a result twice (row numbering, iterations) write it once with
``settled`` instead of computing it again: a second computation could deal the
rows out differently, and a lost executor would have to redo the whole chain.
"""

from __future__ import annotations

import secrets
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared scratch folder: ``spark.checkpoint.dir``.

    A session on one machine (a ``local`` master) may leave it unset; it then
    gets a private folder.  On a cluster such a folder would be out of the
    executors' reach, so a missing setting is an error there.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="masque-work-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared scratch folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, without its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def together(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Both tables joined by ``keys``, neither of them broadcast.

    For tables that both grow with the input.  Spark estimates their size from the compressed files that they come
    from, takes them for small ones and would gather them on its driver.
    """
    return left.join(right.hint("merge"), keys)


def session_secret(spark: SparkSession) -> str:
    """The secret behind keyed shifts and surrogates: the session's ``spark.masque.secret``.

    Where it is unset, a random one is set for the rest of the session.  Set it yourself, and keep it out of
    code, when values have to agree from session to session.
    """
    if not spark.conf.get("spark.masque.secret", None):
        spark.conf.set("spark.masque.secret", secrets.token_hex(16))
    return spark.conf.get("spark.masque.secret")


_HIDDEN: dict[tuple[str, str], Column] = {}


def hidden(text: str) -> Column:
    """``text`` as a constant whose value neither query plans nor event logs show.

    It is read from a table of one row; a plain literal would be printed by ``explain``.
    """
    spark = SparkSession.active()
    name = (spark.sparkContext.applicationId + str(id(spark)), text)
    if name not in _HIDDEN:
        _HIDDEN[name] = spark.createDataFrame([(text,)], "hidden string").scalar()
    return _HIDDEN[name]
