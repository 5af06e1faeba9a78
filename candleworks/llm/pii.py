"""Replacement of personal data and secrets by consistent surrogates.

Detected strings are replaced, not blanked, so the text stays natural.  A
surrogate is drawn from a keyed hash of the original, character by character
within its class: digits stay digits, vowels stay vowels of the same script,
capitals and punctuation stay where they are.  Names keep their last letter,
which carries gender in many languages.  One original has one surrogate in the
whole corpus, so references stay intact; a check for collisions keeps two
originals from sharing one and surrogates from equalling a real string.

Everything is built from Spark's own functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.scratch import stored

# Forms of address in English, German, French, Spanish, Russian and Greek.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mademoiselle Señor Señora Señorita Господин Госпожа Κύριος Κυρία"
).split()
NAME = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(TITLES)})\.? (\p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+)?)"

# Names of settings whose values are secret.
SECRET_SETTINGS = "password passwd pwd secret token api_key apikey access_key".split()

IP_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![\p{N}]|\.\d)"
# All start at a word's beginning: e-mail, IP address, telephone, card and identity numbers, long keys, secret settings.
# No part repeats a group without a bound, and none reads on from every word: long texts would overflow or never end.
FORMS = (
    r"[\p{L}\p{N}._%+-]{1,64}+@(?=[\p{L}\p{N}-]++\.[\p{L}\p{N}-])[\p{L}\p{N}.-]*[\p{L}\p{N}-]",
    IP_ADDRESS,
    r"\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\d)",
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
    r"\d{3}[.-]\d{3}[.-]\d{4}(?!\d)",
    r"\d{3}-\d{2}-\d{4}(?!\d)",
    r"\d{4}(?:[ -]\d{4}){3}(?!\d)",
    r"\d{13,19}(?![\p{L}\p{N}])",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+\d)[A-Za-z0-9_-]{16,}+",
    rf"(?<==|= |: |[=: ][\"'])(?<=(?i:{'|'.join(SECRET_SETTINGS)})[\"']? ?[=:] ?[\"']?)[^\s\"',;]{{6,}}",
)
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(FORMS) + ")"

# Characters that stand in for each other: digits, then vowels and consonants by script.
CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "äöüáéíóúàèùâêîôû",
    "ñçß",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
HEX = "0123456789abcdef"

# Further scripts, as ranges of letters without gaps: Han, Hangul, Hiragana, Katakana, Hebrew, Arabic, Devanagari, Thai.
RANGES = ("一龥", "가힣", "ぁゖ", "ァヺ", "את", "ءغ", "अह", "กะ")

# From this draw on a surrogate also has a part of the keyed hash, which settles every collision.
LAST_PLAIN_DRAW = 8


def _draw(originals: DataFrame, attempt: int, key: str) -> DataFrame:
    """Add each lower-case original's ``surrogate``; another one for each attempt."""
    value = F.col("original")
    is_name = value.rlike(r"^\p{L}+$")
    size = F.length(value)
    # Names keep their last letter, e-mail addresses their last domain, telephone numbers their country.
    fixed_end = F.when(is_name, 1).when(value.contains("@"), F.length(F.substring_index(value, ".", -1)) + 1).otherwise(0)
    fixed_start = F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+\d{1,3}?(?=[ (.-])", 0))).otherwise(0)
    # Columns of their own, so that they are computed once and not for every character.
    known = originals.withColumns(
        {
            "digest": F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(attempt)), value).cast("binary"), 512),
            "is_name": is_name,
            "is_hex": value.rlike("^[0-9a-f]{16,}$") & value.rlike("[a-f]"),
            "begin": fixed_start,
            "end": size - fixed_end,
        }
    )

    def number(i: Column) -> Column:
        return F.conv(F.substring("digest", F.pmod(i * 2, F.lit(125)) + 1, F.lit(4)), 16, 10).cast("int")

    def within(letters: str, c: Column, i: Column) -> Column:
        place = F.instr(F.lit(letters), c)
        return F.substring(F.lit(letters), F.pmod(place + number(i), F.lit(len(letters))) + 1, F.lit(1))

    def in_range(ends: str, c: Column, i: Column) -> Column:
        first, last = map(ord, ends)
        point = F.pmod(F.ascii(c) - first + number(i), F.lit(last - first + 1)) + first
        return F.decode(F.unhex(F.lpad(F.hex(point), 4, "0")), "UTF-16BE")

    def other(c: Column, i: Column) -> Column:
        choice = F.when(F.col("is_hex"), within(HEX, c, i))
        for letters in CLASSES:
            choice = choice.when(F.instr(F.lit(letters), c) > 0, within(letters, c, i))
        for ends in RANGES:
            choice = choice.when(c.between(*ends), in_range(ends, c, i))
        return choice.otherwise(c)

    letters = F.transform(
        F.split(value, ""), lambda c, i: F.when((i >= F.col("begin")) & (i < F.col("end")), other(c, i)).otherwise(c)
    )
    drawn = F.array_join(letters, "")
    if attempt >= 4:
        # Short names may run out of surrogates of their own length.
        more = F.translate(F.substring("digest", 1, attempt), HEX, "aeiounrstlmdaeio")
        drawn = F.when(F.col("is_name"), F.concat(drawn, more)).otherwise(drawn)
    octets = F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(number(i * 3), F.lit(223)) + 1).cast("string")), "."
    )
    drawn = F.when(value.rlike(f"^{IP_ADDRESS}$"), octets).otherwise(drawn)
    found = known.withColumn("surrogate", drawn)
    # A string of signs alone, such as a masked password, has nothing to replace: it becomes letters and digits.
    hashed = F.substring("digest", F.lit(1), F.greatest(F.length("original"), F.lit(6)))
    surrogate = F.when(F.col("surrogate") == value, hashed).otherwise(F.col("surrogate"))
    if attempt >= LAST_PLAIN_DRAW:
        surrogate = F.concat(surrogate, F.substring("digest", 1, 32))
    return found.select("original", surrogate.alias("surrogate"))


def surrogates(originals: DataFrame, key: str) -> DataFrame:
    """A different surrogate for each ``original``, none of them an original itself.

    Each round draws for those still without one.  Of several originals that
    draw the same string the smallest has it, and the others draw again.  The
    later draws are as good as unique, so the rounds come to an end.
    """
    originals = stored(originals.distinct(), "originals")
    done, waiting, attempt = [], originals, 0
    while not waiting.isEmpty():
        drawn = _draw(waiting, attempt, key)
        taken = [originals.select(F.col("original").alias("surrogate"))] + [d.select("surrogate") for d in done]
        free = drawn.join(reduce(DataFrame.union, taken), "surrogate", "left_anti")
        won = stored(free.groupBy("surrogate").agg(F.min("original").alias("original")), "surrogates")
        done.append(won)
        waiting = stored(waiting.join(won, "original", "left_anti"), "waiting")
        attempt += 1
    if not done:
        return originals.withColumn("surrogate", F.col("original"))
    return reduce(DataFrame.unionByName, done)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data and secrets replaced in ``text``.

    Takes any columns with ``doc_id`` and ``text`` among them and returns the
    same rows and columns.  Replaced are e-mail and IP addresses, telephone,
    card and identity numbers, keys and values of secret settings, and names
    after a form of address, wherever else these names stand in that document
    too.  Texts without any, null and empty ones stay as they are.  The same
    ``key`` gives the same surrogates again, as long as nothing collides.
    """
    others = [docs[name] for name in docs.columns if name != "text"]
    # The rows travel as one value, so that no column of theirs can clash with those added here.
    rows = docs.select(F.col("doc_id").alias("doc"), F.col("text").alias("body"), F.struct(*others).alias("row"))
    names = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all("text", F.lit(NAME), 1), lambda n: F.split(n, "[ -]"))))
    marked = docs.select("doc_id", "text").withColumn("_names", names)
    # A literal pattern is compiled once; only documents with names need one of their own.
    pattern = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), F.array_join("_names", "|"), F.lit(r")(?!\p{L})"))
    matches = F.when(F.size("_names") > 0, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(
        F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    )
    found = stored(
        marked.withColumn("_found", matches).where(F.size("_found") > 0).select("doc_id", "_names", "_found"), "entities"
    )
    mentions = found.select("doc_id", F.explode(F.array_distinct(F.transform("_found", F.lower))).alias("original"))
    known = surrogates(mentions.select("original"), key)
    maps = (
        mentions.join(known, "original")
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("original", "surrogate"))).alias("_map"))
    )
    with_names = found.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("_names"))).alias("_names"))
    maps = with_names.join(maps, with_names["doc_id"].eqNullSafe(maps["doc_id"])).select(
        with_names["doc_id"].alias("_doc"), "_names", "_map"
    )

    def in_case_of(found: Column, drawn: Column) -> Column:
        cased = F.zip_with(
            F.split(found, ""), F.split(drawn, ""), lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new)
        )
        return F.array_join(cased, "")

    def rebuilt(pattern: Column) -> Column:
        found = F.regexp_extract_all("body", pattern, F.lit(0))
        drawn = F.transform(found, lambda m: in_case_of(m, F.col("_map")[F.lower(m)]))
        between = F.split("body", pattern, -1)
        return F.array_join(F.zip_with(between, drawn, lambda text, new: F.concat(text, F.coalesce(new, F.lit("")))), "")

    text = (
        F.when(F.col("_map").isNull(), F.col("body"))
        .when(F.size("_names") > 0, rebuilt(pattern))
        .otherwise(rebuilt(F.lit(ENTITY)))
    )
    joined = rows.join(maps, rows["doc"].eqNullSafe(maps["_doc"]), "left").withColumn("body", text)
    return joined.select(*[(F.col("body") if name == "text" else F.col("row").getField(name)).alias(name) for name in docs.columns])
