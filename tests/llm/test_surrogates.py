import random
import re
import time

from pyspark.sql import functions as F

from masque.llm import surrogates

# All persons, numbers and secrets here are made up for the tests.
SECRET = "0123456789abcdef0123456789abcdef01234567"
TEXTS = {
    1: "Write to ann.34@mail7.example.com or ann.34@mail7.example.com, not to bob@mail7.example.com.",
    2: f'Call +1 (017) 555-7713 from 97.51.17.173; token = "{SECRET}" and card 4845168114407329, thanks.',
    3: "Mrs Anna Smith met Mr Smith. Frau Müller and господин Иван Петров came; Herr Bo-Li too.",
    4: "Version 2.0 of 2024-05-06 costs 1,234.50; see a.b@c and 12345 or 1.2.3. Nothing private.",
    5: None, 6: "", 7: "ann.34@mail7.example.com", 8: "für.5@ünï.example.com +49 30 5551234 $1 \\ end",
}


def replaced(spark, texts, key="test"):
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in texts], "doc_id long, text string, _known string, kind int")
    return surrogates.replace_personal_data(docs, key)


def test_surrogates_are_consistent_and_of_the_same_kind(spark):
    rows = replaced(spark, list(TEXTS.items()) + [(1, TEXTS[1])])
    assert rows.columns == ["doc_id", "text", "_known", "kind"]
    found = rows.collect()
    assert len(found) == len(TEXTS) + 1
    new = {r["doc_id"]: r["text"] for r in found}
    assert all(new[n] == TEXTS[n] for n in (4, 5, 6))
    assert len({r["text"] for r in found if r["doc_id"] == 1}) == 1

    one, again, other = re.findall(r"\S+@[\w.]+\w", new[1])
    assert one == again == new[7] != other and "ann.34" not in new[1]
    assert re.fullmatch(r"[a-z]{3}\.\d\d@mail\d+\.example\.net", one)
    assert new[1] == TEXTS[1].replace("ann.34@mail7.example.com", one).replace("bob@mail7.example.com", other)

    assert re.fullmatch(r'Call \+1 \(\d{3}\) 555-\d{4} from (\d+\.){3}\d+; token = "[0-9a-f]{40}" and card \d{16}, thanks\.', new[2])
    assert not any(old in new[2] for old in ("7713", "97.51.17.173", SECRET, "4845168114407329"))

    name = re.fullmatch(r"Mrs (\w+) (\w+) met Mr (\w+)\. Frau (\w+) and господин ([а-яА-Я]+) ([а-яА-Я]+) came; Herr (\w+-\w+) too\.", new[3])
    assert name[2] == name[3] and len({name[2], name[4], name[7]}) == 3
    assert name[1] in surrogates.GIVEN["f", "latin"] and name[5] in surrogates.GIVEN["m", "cyrillic"]
    assert not {"Smith", "Müller", "Петров"} & set(re.findall(r"\w+", new[3]))
    assert new[8].endswith(" $1 \\ end") and "ünï" not in new[8]


def test_same_key_same_text(spark):
    texts = [(n, t) for n, t in TEXTS.items() if t]
    once, again, other = (sorted(map(tuple, replaced(spark, texts, key).collect())) for key in ("a", "a", "b"))
    assert once == again != other


def test_the_register_keeps_values_apart(spark, monkeypatch):
    values = spark.range(3000).select(F.lit("surname").alias("kind"), F.concat(F.lit("Name"), F.conv("id", 10, 36)).alias("value"))
    rows = surrogates.register(values.unionByName(values), "test").collect()  # more values than the first attempts can tell apart
    assert len(rows) == 3000 == len({r["surrogate"] for r in rows})
    # A surrogate that is itself a value in the corpus isn't used.
    first = {r["surrogate"] for r in rows}
    both = values.unionByName(spark.createDataFrame([("surname", s) for s in sorted(first)[:500]], "kind string, value string"))
    again = surrogates.register(both, "test").collect()
    assert not {r["surrogate"] for r in again} & {r["value"] for r in again} and len({r["surrogate"] for r in again}) == 3500


def test_long_text_and_empty_table(spark):
    long = " ".join(f"filler {k} user{k % 50}@mail.example.com" for k in range(3000))
    (row,) = replaced(spark, [(1, long)]).collect()
    assert len(set(re.findall(r"\S+@\S+", row["text"]))) == 50 and "user" not in row["text"]
    assert replaced(spark, [(1, long)]).limit(0).count() == 0
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert surrogates.replace_personal_data(empty, "k").count() == 0


def test_names_are_replaced_whole_and_wherever_they_stand_again(spark):
    # Persons made up for the test.
    texts = {
        1: "Mr McDonald met Mr O'Brien and Frau Müller-Lüdenscheid. McDonald's dog bit O'Brien; Müller-Lüdenscheid laughed.",
        2: "Schmidt rang. Mrs Anna Maria Schmidt came, Anna Maria left, and Schmidt-led talks ended. Schmidtville stays.",
        3: "Frau Dr. Ida von der Leiten spoke to Mr J. R. Tolkamp Mrs Vance. Leiten, Tolkamp and Vance agreed.",
        4: "The McDonald farm has no title here.",
    }
    new = {r["doc_id"]: r["text"] for r in replaced(spark, list(texts.items())).collect()}
    one = re.fullmatch(r"Mr (\w+) met Mr (\w+) and Frau (\w+-\w+)\. (\w+)'s dog bit (\w+); (\w+-\w+) laughed\.", new[1])
    assert one.groups()[:3] == one.groups()[3:] and len(set(one.groups())) == 3
    two = re.fullmatch(r"(\w+) rang\. Mrs (\w+) (\w+) (\w+) came, (\w+) (\w+) left, and (\w+)-led talks ended\. Schmidtville stays\.", new[2])
    assert two[1] == two[4] == two[7] and two.group(2, 3) == two.group(5, 6)
    three = re.fullmatch(r"Frau Dr\. (\w+) von der (\w+) spoke to Mr [A-Z]\. [A-Z]\. (\w+) Mrs (\w+)\. (\w+), (\w+) and (\w+) agreed\.", new[3])
    assert three.group(2, 3, 4) == three.group(5, 6, 7)
    left = set(re.findall(r"[\w'-]+", " ".join(new[n] for n in (1, 2, 3))))
    assert not left & {"McDonald", "Donald", "Brien", "O'Brien", "Müller", "Lüdenscheid", "Schmidt", "Maria Schmidt", "Leiten", "Tolkamp", "Vance"}
    assert new[4] == texts[4]


def test_long_secrets_and_national_phone_numbers(spark):
    # Keys and numbers made up for the test.
    secrets = ["0123456789abcdef" * 20, "sk-" + "Ab3_x-" * 60 + "Z9", "ghp_" + "q7W" * 100]
    phones = ["(030) 555-1234", "030 5551234", "030/555-1234", "0151 23456789", "01 23 45 67 89", "(415) 555-2671", "415-555-2671",
              "0049 30 5551234", "(030) 5551234"]
    plain = "On 05-06-2024, 05.06.2024 or 2024-05-06 at 09:30 we sold 1,234.50 of 0.12345678 and 12345 in 2010-2015 (2019) 12."
    rows = list(enumerate([f"It is {value}, ok" for value in secrets + phones] + [plain]))
    new = {r["doc_id"]: r["text"] for r in replaced(spark, rows).collect()}
    assert new[len(rows) - 1] == plain
    for n, value in enumerate(secrets + phones):
        found = re.fullmatch(r"It is (.+), ok", new[n])[1]
        assert len(found) == len(value) and found != value
        assert re.sub(r"\w", "", found) == re.sub(r"\w", "", value) or n < len(secrets)
        assert not any(value[k: k + 12] in found for k in range(4, len(value) - 12)), value
    assert new[len(secrets)].startswith("It is (0")


def test_scripts_capitals_and_ordinary_words(spark):
    # Persons, addresses and passwords made up for the test.
    texts = {1: "Mr Long came. Long ago, in May, Mr May said so.", 2: "Dr. Jane Roe met Prof. ROE. Jane left.", 3: "Mrs SMITH wrote to 王小明@例子.test",
             4: "Herr Γιώργος Παππάς, kurz Παππάς", 5: "from 2001:db8:85a3::8a2e:370:7334 at 12:30:45 with password=hunter2hunter2",
             6: "Miss Ann-Marie Clay-Stone"}
    new = {r["doc_id"]: r["text"] for r in replaced(spark, list(texts.items())).collect()}
    assert re.fullmatch(r"Mr (?!Long)\w+ came\. Long ago, in May, Mr (?!May)\w+ said so\.", new[1])
    two = re.fullmatch(r"Dr\. (\w+) (\w+) met Prof\. ([A-Z]+)\. (\w+) left\.", new[2])
    assert two[1] == two[4] != "Jane" and "Roe" not in new[2] and "ROE" not in new[2]
    three = re.fullmatch(r"Mrs ([A-Z]+) wrote to (\w+)@mail\d+\.example\.net", new[3])
    assert three[1] != "SMITH" and all("\u4e00" <= c <= "\u9fff" for c in three[2]) and three[2] != "王小明"
    four = re.fullmatch(r"Herr ([α-ωΑ-Ω]+) ([α-ωΑ-Ω]+), kurz ([α-ωΑ-Ω]+)", new[4])
    assert four[2] == four[3] != "Παππάς"
    five = re.fullmatch(r"from ([0-9a-f:]+) at 12:30:45 with password=(\w{14})", new[5])
    assert five[1] != "2001:db8:85a3::8a2e:370:7334" and five[2] != "hunter2hunter2"
    assert re.fullmatch(r"Miss \w+ [A-Z]\w+-[A-Z]\w+", new[6]) and "Clay" not in new[6]


def test_plans_do_not_show_the_key(spark):
    rows = replaced(spark, [(1, "Mr J. Doe wrote to a.b@mail.example.com")], "made-up-key")
    assert "made-up-key" not in rows._jdf.queryExecution().toString()


def test_texts_with_personal_data_are_told_as_by_the_patterns_themselves(spark):
    # Addresses, numbers, persons and secrets made up for the test, whole and with characters lost or exchanged.
    titles = "|".join((surrogates._FEMALE_TITLES, surrogates._MALE_TITLES, surrogates._TITLES)).split("|")
    whole = [f"{title}{dot} Roe" for title in titles for dot in ("", ".")] + [
        "a@b.c", "王小明@例子.test", "0123456789abcdef" * 2, "abcdefab" * 4, "AKIA" + "B7" * 8, "ghp_" + "q7" * 8, "xoxb-" + "1a" * 8,
        "xoxp-" + "1a" * 8, "sk-" + "Z_" * 8, "password=hunter22", "Secret: 'hunter22", "token 'hunter22", 'key" : "hunter22', "Key= hunter22",
        "1.2.3.4", "v11.22.33.44", "1:2:3:4:5:6:7:8", "a::b", "2001:db8::7334", "+1 (2) 3 4 5 6 7 8", "+1234567", "+49 30 5551234",
        "(03) / 1 2 3 4 5", "(030) 555-1234", "0312345", "03 / 1 2 3 4 5", "0049 30 5551234", "415-555-2671", "4845 1681 1440 7329", "4845168114407"]
    rng = random.Random(3)
    texts = [before + value + after for value in whole for before in ("", "so ", "x", "é", "7", ".", "(") for after in ("", " ok", "7", ".")]
    for value in whole * 60:
        at = rng.randrange(len(value))
        texts.append(value[:at] + rng.choice(["", " ", ".", ":", "-", "5", "a", "M", "@", "'"]) + value[at + rng.randrange(2):])
    df = spark.createDataFrame([(t,) for t in [*texts, "", None]], "text string")
    rows = df.select("text", surrogates.has_personal_data(F.col("text")).alias("has"),
                     F.coalesce(F.col("text").rlike(surrogates._ANY), F.lit(False)).alias("expected")).collect()
    assert [r["text"] for r in rows if r["has"] != r["expected"]] == []
    assert {r["text"] for r in rows if r["has"]} >= set(whole) and sum(not r["has"] for r in rows) > 500


def test_texts_without_personal_data_are_passed_over_fast(spark):
    prose = "The river runs past old mills, and few people walk there after dark; in 1987 it froze. " * 40
    df = spark.range(0, 4000, 1, 4).select(F.concat(F.lit(prose), F.col("id").cast("string")).alias("text"))

    def seconds(condition):
        took = []
        for _ in range(3):
            start = time.perf_counter()
            assert df.where(condition).count() == 0
            took.append(time.perf_counter() - start)
        return min(took)

    assert seconds(surrogates.has_personal_data(F.col("text"))) < 0.7 * seconds(F.col("text").rlike(surrogates._ANY))
