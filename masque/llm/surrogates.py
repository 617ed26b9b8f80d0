"""Replacing personal data in texts by surrogates of the same kind.

Emails, phone numbers, IP and card numbers, secrets and titled names are found
by pattern.  Each different value gets one surrogate for the whole corpus, made
from a keyed hash: letters stay letters of their script and case, digits stay
digits, punctuation stays, and names fit the gender of the title before them.

All name words after a title count, initials and surname prefixes between them
included.  Where one of these names stands again in the same text, with or
without a title, it gets the same surrogate.  Names that are ordinary words too,
such as Long or May, are replaced after a title only.

A register of all values makes sure that surrogates are distinct.  A value
whose surrogate another value has taken, or whose surrogate is itself a value
in the corpus, tries the next one until none is left.  So two persons stay two,
and one person stays one in every text.

Edge cases: null and empty texts stay as they are, as do texts without personal
data; repeated rows get equal texts; extra columns are kept.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masque.llm.common import unused
from masque.shared import hidden, settled

_FEMALE_TITLES = r"Mrs|Ms|Miss|Frau|Señora|Madame|Signora|госпожа|Госпожа"
_MALE_TITLES = r"Mr|Herr|Herrn|Señor|Monsieur|Signor|господин|Господин"
#: Titles that fit everybody.
_TITLES = r"Dr|Prof|Doctor|Professor"
#: Names that also begin sentences as ordinary words, or are months; in lower case.
ORDINARY_NAMES = ("april august baker bank banks bell bird black bush butler church cook cross day dean english fall field fields fish "
                  "fisher ford fox french frost german gold grant gray green hall hill holiday house hunt hunter july june king "
                  "lake lamb lane law little long love major march mark mason may miller moon moore north page park parks pope "
                  "price prince rice rich river rivers rose sharp short silver small snow south spring stone strong summer sun "
                  "walker wall war ward waters way weaver west white will winter wise wolf wood woods young "
                  "alt bauer berg engel fuchs gross jung kaiser klein koch kurz lang neu richter roth schwarz sommer stark "
                  "vogel weber winkler petit grand blanc noir roy roi rey reyes campo flores luna").split()
#: Capitals, apostrophes and hyphens may stand inside; a possessive 's isn't part of the name, nor is a further title.
_NAME_WORD = (rf"(?!(?:{_FEMALE_TITLES}|{_MALE_TITLES})(?!\p{{L}}))(?=\p{{Lu}}['’-]?[\p{{L}}\p{{M}}])"
              r"\p{Lu}[\p{L}\p{M}]*+(?:['’-](?!s(?!\p{L}))\p{L}[\p{L}\p{M}]*+)*+")
_DEGREE = r"(?:Dr|Prof)\.?"
_PREFIX = r"(?:v[ao]n(?: de[mnr]?)?|de(?: l[ao]s?)?|del|della|di|da|dos|du|bin|ibn|ter)"
_INITIAL = r"\p{Lu}(?:\.-?\p{Lu})*+\.?"
_BETWEEN = rf"(?:(?:{_DEGREE}|{_PREFIX}|{_INITIAL}) )*+"
#: Phone numbers without a country's code: an area code in brackets, one after a leading 0 (but no date and no card
#: number), or three, three and four digits.  Without any area code, a number can't be told from other numbers.
_NATIONAL = (r"(?<![\p{L}\p{N}])\(\d{2,6}\) ?[/-]? ?\d(?:[ ./-]?\d){4,9}(?!\d)"
             r"|(?<![\p{L}\p{N}+][.,:/-]|[\p{L}\p{N}+])(?:00?[1-9](?!\d?[./-]\d\d?[./-](?:\d\d)?\d\d(?![ ./-]?\d))"
             r"(?!(?:[ -]?\d){11})\d{0,4}(?: ?[/-] ?|[ .])?\d(?:[ ./-]?\d){4,10}|[2-9]\d\d[ .-]\d{3}[ .-]\d{4})(?![\p{L}\p{N}])")
#: Kind -> pattern.  The first kind whose pattern fits a place wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": (r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+(?![\p{L}\p{N}])|(?:AKIA|ghp_|xox[bp]-|sk-)[A-Za-z0-9_-]{16,}+)"
               r"|(?<=[:=\x22']|[:=] )(?<=(?:[Pp]assword|[Ss]ecret|[Tt]oken|[Kk]ey)[\x22']?[:= ]{1,3}[\x22']?)[A-Za-z0-9+/_-]{8,}+"),
    "ip": (r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
           r"|(?<![\p{L}\p{N}:])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
           r"|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])"),
    "phone": rf"(?<![\p{{L}}\p{{N}}])\+\d{{1,3}}[ .-]?(?:\(\d{{1,5}}\)[ .-]?)?\d(?:[ .-]?\d){{5,12}}(?!\d)|{_NATIONAL}",
    "card": r"(?<![\p{L}\p{N}.+])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}})(?:{_FEMALE_TITLES}|{_MALE_TITLES}|{_TITLES})\.? {_BETWEEN}{_NAME_WORD}(?: {_BETWEEN}{_NAME_WORD})*+",
}
_ANY = "|".join(PATTERNS.values())
#: What every match of these kinds contains.  Each begins with a rare character, so it is found or missed several times
#: faster than the kinds' own patterns, which look around at every letter.
_SIGNS = (
    (("email",), r"@[\p{L}\p{N}-]++\.[\p{L}\p{N}-]"),
    (("secret",), r"[0-9a-f]{32}"),
    (("secret",), r"[Agsx](?:KIA|hp_|k-|ox[bp]-)[A-Za-z0-9_-]{16}"),
    (("secret",), r"[:=\x22'] ?(?<=(?:[Pp]assword|[Ss]ecret|[Tt]oken|[Kk]ey)[\x22']?[:= ]{1,3}[\x22']?)[A-Za-z0-9+/_-]{8}"),
    (("ip",), r"[.:](?:\d{1,3}\.\d{1,3}\.\d|[0-9a-fA-F]{0,4}:[0-9a-fA-F])"),
    (("phone", "card"), r"\d(?:[ ./()-]{0,4}\d){6}"),
    (("name",), rf"[DFHMPS]\p{{L}}++\.? (?<=(?:{_FEMALE_TITLES}|{_MALE_TITLES}|{_TITLES})\.? )"),
    (("name",), r"оспо(?:дин|жа)\.? "),
)
#: Kinds of name words that are looked for again without a title; of a word that is several, the first counts.
_NAME_KINDS = ("surname", "given-f", "given-m", "given-n")

#: Letters and digits that stand in for each other.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
#: Letters for scripts of which not every letter is listed here, by what tells their letters.
OTHER_SCRIPTS = {r"\p{IsHan}": "安本成大东方高光国海和华江金兰林龙明南平青山石天文小新星云中", r"\p{IsArabic}": "ابتجحدرزسشصطعفقكلمنهوي",
                 r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
                 r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя", r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
#: Given names by gender and script, and syllables that surnames are made of.
GIVEN = {
    ("f", "latin"): "Anna Clara Elena Emma Helena Ida Irene Julia Laura Lea Maria Marta Nora Paula Sara Vera".split(),
    ("m", "latin"): "Adam Anton Bruno David Emil Felix Hugo Jan Leo Lukas Martin Oskar Paul Simon Tomas Viktor".split(),
    ("n", "latin"): "Alex Andrea Charlie Chris Jamie Kim Lou Marian Noel Robin Sam Sascha Toni Valentine".split(),
    ("f", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Иван Олег Павел Роман Юрий".split(),
    ("n", "cyrillic"): "Валя Женя Саша Слава".split(),
}
SYLLABLES = {"latin": "bar den fel gor hal kem lin mor nes par rud sel tam var wen zor".split(),
             "cyrillic": "бар ден фел гор хал кем лин мор нес пар руд сел там вар вен зор".split()}


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(number, F.lit(len(values))) + 1).cast("int"))


def _picks(values: list[str], draw, last: Column, between: str) -> Column:
    """Drawn values number 0 to ``last``, joined."""
    return F.array_join(F.transform(F.sequence(F.lit(0), last.cast("int")), lambda n: _pick(values, draw(n))), between)


def _alike(value: Column, draw) -> Column:
    """``value`` with every letter and digit exchanged for one of its own script and case."""
    def exchange(char: Column, at: Column) -> Column:
        number = draw(at)
        by_kind = None
        for letters in ALPHABETS:
            fits, new = F.lit(letters).contains(char), F.lit(letters).substr(
                (F.pmod(number, F.lit(len(letters))) + 1).cast("int"), F.lit(1))
            by_kind = F.when(fits, new) if by_kind is None else by_kind.when(fits, new)
        other = F.lit(ALPHABETS[1]).substr((F.pmod(number, F.lit(26)) + 1).cast("int"), F.lit(1))
        for letter, letters in reversed(OTHER_SCRIPTS.items()):
            at_random = F.lit(letters).substr((F.pmod(number, F.lit(len(letters))) + 1).cast("int"), F.lit(1))
            other = F.when(char.rlike(letter), at_random).otherwise(other)
        return by_kind.when(char.rlike(r"^\p{L}$"), other).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), exchange), "")


def surrogate(kind: Column, value: Column, attempt: Column, key: Column) -> Column:
    """The surrogate of ``value`` at this attempt.  Later attempts have more values to choose from."""
    def draw(at: Column | int) -> Column:
        return F.xxhash64(key, kind, value, attempt, F.lit(at) if isinstance(at, int) else at)

    alike = _alike(value, draw)
    hexadecimal = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.lower(F.hex(F.pmod(draw(i), F.lit(16))))), "")
    email = F.concat(_alike(F.substring_index(value, "@", 1), draw), F.lit("@mail"), F.pmod(draw(-1), F.lit(100_000)),
                     F.lit(".example.net"))
    octets = [F.pmod(draw(-n), F.lit(256)).cast("string") for n in (1, 2, 3, 4)]
    ip = F.concat_ws(".", F.when(attempt < 20, "10").otherwise(octets[3]), *octets[:3])
    long_ip = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == ":", c).otherwise(
        F.lower(F.hex(F.pmod(draw(i), F.lit(16)))))), "")
    ip = F.when(value.contains(":"), long_ip).otherwise(ip)
    # Numbers with the exchange 555 belong to nobody.
    phone = F.when(attempt < 20, F.regexp_replace(alike, r"\d{3}([ .-]?\d{4})$", "555$1")).otherwise(alike)
    # A country's code stays, as do the zeros before an area code.
    prefix = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=\D)|\(?0+)", 0)
    phone = F.concat(prefix, phone.substr(F.length(prefix) + 1, F.length(value)))
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsLatin}"), "latin").otherwise("other")
    given, surname = F.lit(None).cast("string"), F.lit(None).cast("string")
    for (gender, letters), names in GIVEN.items():
        one = _pick(names, draw(-1))
        more = _picks(names, draw, F.floor(attempt / 4), "-")
        given = F.coalesce(given, F.when((kind == f"given-{gender}") & (script == letters),
                                         F.when(attempt < 4, one).otherwise(more)))
    for letters, parts in SYLLABLES.items():
        made = _picks(parts, draw, F.floor(attempt / 4) + 2, "")
        second = _picks(parts, lambda n: draw(n + 100), F.lit(1), "")
        double = F.when(value.contains("-"), F.concat(F.initcap(made), F.lit("-"), F.initcap(second)))
        surname = F.coalesce(surname, F.when((kind == "surname") & (script == letters), F.coalesce(double, F.initcap(made))))
    capitals = (value == F.upper(value)) & (F.length(value) > 1)
    given, surname = (F.when(capitals, F.upper(name)).otherwise(name) for name in (given, surname))
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", phone)
            .when((kind == "secret") & value.rlike("^[0-9a-f]+$"), hexadecimal)
            .when(kind.startswith("given"), F.coalesce(given, alike)).when(kind == "surname", F.coalesce(surname, alike))
            .otherwise(alike))


def has_personal_data(text: Column) -> Column:
    """Whether any of ``PATTERNS`` fits somewhere in ``text``; false for null."""
    fits = [text.rlike(sign) & text.rlike("|".join(PATTERNS[kind] for kind in kinds)) for kinds, sign in _SIGNS]
    return F.coalesce(reduce(or_, fits), F.lit(False))


def _parts(found: Column) -> Column:
    """What a match consists of: its kind and value; of a name, title, given name and surname apart."""
    # Passwords are told by what stands before them, so nothing in the match itself shows that it is one.
    kind = F.when(found.rlike(rf"^(?:{_FEMALE_TITLES}|{_MALE_TITLES}|{_TITLES})\.? "), "name").otherwise("secret")
    for name in reversed([k for k in PATTERNS if k != "name"]):
        kind = F.when(found.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    words = F.split(found, " ")
    last = F.size(words) - 1
    gender = F.when(words[0].rlike(rf"^(?:{_FEMALE_TITLES})\.?$"), "given-f").when(
        words[0].rlike(rf"^(?:{_MALE_TITLES})\.?$"), "given-m").otherwise("given-n")
    def one(k: Column, v: Column) -> Column:
        return F.struct(k.alias("kind"), v.alias("value"))

    name = F.transform(words, lambda word, n: one(
        F.when((n == 0) | word.rlike(rf"^(?:{_DEGREE}|\p{{Ll}}+)$"), "title").when(n == last, "surname")
        .when(word.rlike(f"^{_INITIAL}$"), "initial").otherwise(gender), word))
    return F.when(kind == "name", name).otherwise(F.array(one(kind, found)))


def _again(piece: Column, names: Column, known: Column) -> Column:
    """``piece`` of a text with surrogates wherever one of ``names`` stands as a whole word."""
    # The longest first, so that a double name isn't taken for its first half.
    longest = F.transform(F.array_sort(F.transform(names, lambda n: F.struct((-F.length(n)).alias("size"), n.alias("name")))),
                          lambda n: n["name"])
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join(longest, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    new = F.transform(F.regexp_extract_all(piece, pattern, F.lit(0)), lambda name: F.coalesce(*[
        F.element_at(known, F.struct(F.lit(kind).alias("kind"), name.alias("value"))) for kind in _NAME_KINDS]))
    return _woven(F.split(piece, pattern, -1), new)


def _woven(between: Column, new: Column) -> Column:
    """The pieces of a text with ``new`` put between them."""
    return F.array_join(F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def register(values: DataFrame, secret: str) -> DataFrame:
    """One distinct ``surrogate`` for each different ``kind`` and ``value``; none of them is itself a value."""
    values, key = settled(values.distinct()), F.col("_key")
    waiting, fixed = values.withColumn("attempt", F.lit(0)), None
    while True:
        tried = settled(waiting.withColumn("_key", hidden(secret)).withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)).drop("_key"))
        first = tried.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        free = first.join(values.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if fixed is not None:
            free = free.join(fixed, ["kind", "surrogate"], "left_anti")
        free = settled(free.select("kind", "value", "surrogate"))
        fixed = free if fixed is None else settled(fixed.unionByName(free))
        waiting = settled(tried.join(free, ["kind", "value"], "left_anti").select(
            "kind", "value", (F.col("attempt") + 1).alias("attempt")))
        if waiting.isEmpty():
            return fixed


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates for all personal data in ``text``; nothing else changes.

    ``key`` is the caller's secret: the same key gives the same surrogates while the values stay the same.
    Only texts with personal data are shuffled, to meet their surrogates.
    """
    one, two, spots, known, names, secret = unused(docs, "_text_hash", "_text_hash_2", "_found", "_known", "_names", "_secret")
    has = has_personal_data(F.col(text))
    marked = docs.where(has).withColumns({
        one: F.xxhash64(text), two: F.xxhash64(F.lit(1), text),
        spots: F.transform(F.regexp_extract_all(text, F.lit(f"({_ANY})"), F.lit(1)), _parts)})
    uses = settled(marked.select(F.col(one).alias("one"), F.col(two).alias("two"),
                                 F.explode(F.array_distinct(F.flatten(spots))).alias("part"))
                   .select("one", "two", "part.*").where(~F.col("kind").isin("title", "initial")).distinct())
    given = register(uses.select("kind", "value"), key)
    by_text = uses.join(given, ["kind", "value"]).groupBy(F.col("one").alias(one), F.col("two").alias(two)).agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("kind", "value"), "surrogate"))).alias(known))

    def exchange(part: Column) -> Column:
        initial = _alike(part["value"], lambda at: F.xxhash64(F.col(secret), part["kind"], part["value"], at))
        return F.when(part["kind"] == "initial", initial).otherwise(
            F.coalesce(F.element_at(F.col(known), part), part["value"]))

    new = F.transform(spots, lambda found: F.array_join(F.transform(found, exchange), " "))
    between = F.split(F.col(text), _ANY, -1)
    people = F.array_distinct(F.transform(F.filter(
        F.flatten(spots), lambda part: part["kind"].isin(*_NAME_KINDS) & ~F.lower(part["value"]).isin(*ORDINARY_NAMES)),
        lambda part: part["value"]))
    between = F.when(F.size(F.col(names)) > 0, F.transform(between, lambda piece: _again(piece, F.col(names), F.col(known)))
                     ).otherwise(between)
    whole = _woven(between, new)
    changed = marked.join(by_text, [one, two], "left").withColumn(secret, hidden(key)).withColumn(names, people).withColumn(text, whole).select(*docs.columns)
    return docs.where(~has).unionByName(changed)
