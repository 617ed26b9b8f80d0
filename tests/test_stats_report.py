import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from masque.operators import quality, stats

# Made-up rows of the persons table, used across the tests.
ROWS = [
    ("female", "Portugal", "Porto", "PT", "post.example", "[70-80]", 41.0, -8.5),
    ("male", "Chile", "Arica", "CL", "brief.example", "[0-10]", -18.5, -70.25),
    ("female", "Portugal", "Braga", "PT", "post.example", "[20-30]", 41.5, -8.25),
    ("other", "Kenya", "Nakuru", "KE", "post.example", "[60-70]", -0.25, 36.0),
    ("other", "Chile", "Talca", "CL", "post.example", "[70-80]", -35.5, -71.75),
    ("male", "Portugal", "Faro", "PT", "carta.example", "[60-70]", 37.0, -8.0),
]
SCHEMA = ("gender string, country string, city string, country_code string, email string, birthday string, "
          "latitude float, longitude float")


def persons(spark, rows=ROWS):
    df = spark.createDataFrame(rows, SCHEMA)
    for c in ["firstname", "lastname", "phone", "street", "streetName", "buildingNumber", "zipcode", "image",
              "website"]:
        df = df.withColumn(c, F.lit("****"))
    return df


def test_shares(spark):
    p = persons(spark)
    assert [tuple(r) for r in stats.email_provider_stats(p).collect()] == [
        (1, "post.example", 4, 66.67), (2, "brief.example", 1, 16.67), (3, "carta.example", 1, 16.67)]
    assert [tuple(r) for r in stats.country_stats(p).collect()] == [
        (1, "Portugal", 3, 50.0), (2, "Chile", 2, 33.33), (3, "Kenya", 1, 16.67)]
    assert [tuple(r)[1:3] for r in stats.age_group_stats(p).collect()] == [
        ("[0-10]", 1), ("[20-30]", 1), ("[60-70]", 2), ("[70-80]", 2)]
    by_country = {(r.country, r.email_provider): (r.user_count, r.country_percentage) for r in stats.email_by_country(p).collect()}
    assert by_country == {
        ("Chile", "brief.example"): (1, 50.0), ("Chile", "post.example"): (1, 50.0), ("Kenya", "post.example"): (1, 100.0),
        ("Portugal", "carta.example"): (1, 33.33), ("Portugal", "post.example"): (2, 66.67)}


def test_provider_questions(spark):
    p = persons(spark)
    assert stats.country_provider_percentage(p, "Portugal", "post.example").first()[0] == 66.67
    assert stats.country_provider_percentage(p, "Atlantis", "post.example").first()[0] == 0.0
    assert stats.seniors_with_provider(p, 60, "post.example").first()[0] == 3
    assert stats.seniors_with_provider(p, 20, "post.example").first()[0] == 2  # five bands: up to [60-70]
    assert stats.seniors_with_provider(p, 65, "post.example").first()[0] == 0
    top = sorted(tuple(r) for r in stats.top_provider_countries(p, 2, "post.example").collect())
    assert top == [(1, "Portugal", 2), (2, "Chile", 1), (2, "Kenya", 1)]
    assert [tuple(r) for r in stats.distinct_values(p).collect()] == [(1, "Chile"), (2, "Kenya"), (3, "Portugal")]
    assert stats.filter_persons(p, "Portugal", ["carta.example", "brief.example"]).count() == 1


def test_ties_nulls_and_open_bands(spark):
    rows = ROWS + [("x", None, None, None, "post.example", "[110-120]", None, None),
                   ("x", None, None, None, "post.example", "[unknown]", None, None),
                   ("x", "chile", None, None, "Post.example", "[60-70]", None, None)]
    p = persons(spark, rows)
    assert stats.seniors_with_provider(p, 60, "post.example", bands=None).first()[0] == 4
    top = {r.country: r.rank for r in stats.top_provider_countries(p, 1, "post.example").collect()}
    assert top == {None: 1, "Portugal": 1}
    top = {r.country: r.rank for r in stats.top_provider_countries(p, 3, "post.example").collect()}
    assert top == {None: 1, "Portugal": 1, "Chile": 3, "Kenya": 3}
    ebc = {(r.country, r.email_provider): r.country_percentage for r in stats.email_by_country(p).collect()}
    assert ebc[(None, "post.example")] is None and ebc[("chile", "Post.example")] == 100.0


def test_positions_of_many_groups(spark):
    # More groups than one shuffle partition holds; all columns are written, as a table would be.
    domains = spark.range(0, 1_600_000).selectExpr("concat(hex(xxhash64(id)), '.example') as email", "'c' as country")
    domains = domains.unionByName(domains.limit(1000))
    for numbered in (stats.email_provider_stats(domains), stats.email_by_country(domains)):
        rows = numbered.select("position", "user_count", "email_provider")
        before = F.lag(F.struct(-F.col("user_count"), F.col("email_provider"))).over(Window.orderBy("position"))
        wrong = rows.withColumn("before", before).agg(
            F.count(F.lit(1)), F.min("position"), F.max("position"), F.count_distinct("position"),
            F.count_if(F.col("before") >= F.struct(-F.col("user_count"), F.col("email_provider")))).first()
        assert tuple(wrong) == (1_600_000, 1, 1_600_000, 1_600_000, 0)


def test_numbering_is_dense_across_partitions(spark):
    df = spark.range(0, 5000).selectExpr("cast(id % 1777 as string) as email")
    out = stats.email_provider_stats(df.repartition(13))
    positions = sorted(r.position for r in out.collect())
    assert positions == list(range(1, 1778))
    top = out.orderBy("position").limit(3).collect()
    assert [r.user_count for r in top] == [3, 3, 3]
    assert [r.email_provider for r in top] == sorted(r.email_provider for r in top)


def test_pii_leak_check(spark):
    rows = [("x", "c", None, None, "a@b.example", "[30-40]", None, None),
            ("x", "c", None, None, "****@****", "[35-45]", None, None),
            ("x", "c", None, None, "d.example", "1990-01-01", None, None)]
    df = persons(spark, rows)
    df = df.withColumn("phone", F.when(F.col("email") == "d.example", F.lit("+1555")).otherwise(F.col("phone")))
    got = {r.column_name: r.violations for r in quality.pii_leak_check(df).collect()}
    assert len(got) == 11
    assert got["email"] == 1 and got["birthday"] == 2 and got["phone"] == 1 and got["firstname"] == 0


def test_reidentification_risk(spark):
    rows = ROWS + [ROWS[1]] * 2
    got = [tuple(r) for r in quality.reidentification_risk(persons(spark, rows)).orderBy("position").collect()]
    assert got == [(1, "1", 5, 5), (3, "3-4", 1, 3)]
