"""Replacing personal data in texts by surrogates that keep a text useful.

Found are mail addresses, phone numbers, payment card and account numbers, network
addresses, access keys, passwords and tokens, and names behind a title.  The words of these
names are also replaced where they stand without a title in the same text.  A surrogate keeps
the form of what it stands for: digits stay digits, letters stay letters of their script and
case, marks stay where they are, card numbers stay valid or invalid, and a name behind a
woman's or man's title gets a woman's or man's name.  Given names and surnames have surrogates
of their own, so that the mentions of a person still belong together.

A surrogate follows from the entity and a secret key alone, so an entity has the same one
wherever it occurs.  All distinct entities are checked together: where several would share a
surrogate, or one would equal a real entity, others are made until none does.  After a few
turns they get longer, so that short entities do not run out of surrogates.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import saved, unused_name
from churnkit.sources.tables import read_table

#: Environment variable that holds the secret key of the surrogates.
KEY_VARIABLE = "SURROGATE_KEY"

#: Titles before women's and men's names.
WOMEN = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа)\.?+ "
MEN = r"(?:Mr|Herr|Monsieur|Señor|Sr|Г-н)\.?+ "
#: Words before secrets.
SECRET = r"(?i:password|passwd|pwd|token|secret|api_?key)\s{0,2}[=:]\s{0,2}[\"']?"
#: What is part of a match but not of the entity.
CONTEXT = rf"\A{SECRET}"

MAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
CARD = r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?!\d)"
OTHER = [
    r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    r"\b(?:ghp_|gho_|sk-|sk_|pk_)[A-Za-z0-9_]{16,}+",
    r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",  # bank accounts
    r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",  # phone numbers
    r"(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",  # social security numbers
    rf"\b{SECRET}[^\s\"',;]{{6,}}+",
]
#: All that is replaced besides names.
ENTITY = "|".join([MAIL, ADDRESS, CARD, *OTHER])
#: A title and the one or two words of a name behind it.
NAME = rf"\b(?:{WOMEN}|{MEN})\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?+"
#: Kinds of the words of names. A word that a text has in several kinds counts as the first of them.
MAN, WOMAN, SURNAME = "given name, man", "given name, woman", "surname"

#: Given names by sex and script.
GIVEN_NAMES = {
    (True, True): ["Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    (False, True): ["Adam", "David", "Felix", "Jonas", "Lucas", "Martin", "Oscar", "Simon"],
    (True, False): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    (False, False): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
}
#: Turns in which surrogates are as long as what they stand for. Each later turn adds a character.
SAME_LENGTH = 3
#: Characters that replace one another. Letters outside them become Latin ones of the same case.
ALPHABETS = ["0123456789", "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]
LATIN_LOWER, LATIN_UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def check_sum(digits: Column) -> Column:
    """The sum that is a multiple of 10 for valid card numbers, of an array of digits."""
    twice = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    weighted = F.transform(F.reverse(digits), lambda d, k: F.when(k % 2 == 1, twice(d)).otherwise(d))
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + d)


def reshaped(value: Column, seed: Column) -> Column:
    """``value`` with each letter and digit replaced by one of its kind, as ``seed`` has it."""
    def another(c: Column, k: Column) -> Column:
        pick = lambda letters: F.substr(F.lit(letters), (F.pmod(F.xxhash64(seed, k), F.lit(len(letters))) + 1).cast("int"), F.lit(1))
        found = F.when(F.lit(False), c)
        for letters in ALPHABETS:
            found = found.when(F.instr(F.lit(letters), c) > 0, pick(letters))
        return found.when(c.rlike(r"\p{Lu}"), pick(LATIN_UPPER)).when(c.rlike(r"\pL"), pick(LATIN_LOWER)).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), another), "")


def name_words(text: Column) -> Column:
    """``match`` and ``kind`` of each word of the names behind titles."""
    def words(name: Column) -> Column:
        parts = F.split(F.regexp_replace(name, rf"\A(?:{WOMEN}|{MEN})", ""), " ")
        given = F.when(name.rlike(rf"\A{WOMEN}"), WOMAN).otherwise(MAN)
        kind = lambda k: F.when(k < F.size(parts) - 1, given).otherwise(SURNAME)
        return F.transform(parts, lambda word, k: F.struct(word.alias("match"), kind(k).alias("kind")))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), words))


def entity_pattern(text: Column) -> Column:
    """The pattern of all that is replaced in a text, with the words of its names."""
    words = F.array_distinct(name_words(text)["match"])
    named = F.concat(F.lit(rf"{ENTITY}|(?<!\pL)(?=\p{{Lu}})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{Ll})"))
    return F.when(F.size(words) > 0, named).otherwise(F.lit(ENTITY))


def surrogate(kind: Column, value: Column, turn: Column, seed: Column) -> Column:
    """The surrogate of an entity for a turn and its seed, by the entity's kind."""
    def longer(text: Column) -> Column:
        last = F.regexp_extract(text, r"[\pL\pN]?\z", 0)
        return F.concat(text, F.repeat(F.when(last == "", "a").otherwise(last), F.greatest(turn - SAME_LENGTH + 1, F.lit(0))))

    other = reshaped(longer(value), seed)
    octets = [F.pmod(F.xxhash64(seed, F.lit(k)), F.lit(223 if k == 0 else 256)) + (1 if k == 0 else 0) for k in range(4)]
    # A card number keeps its first digit, and its last one makes it as valid as it was.
    digits = lambda text: F.transform(F.split(F.regexp_replace(text, r"\D", ""), ""), lambda d: d.cast("int"))
    card = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(other, F.lit(2), F.length(value) - 2))
    last = F.pmod(check_sum(digits(value)) - check_sum(digits(F.concat(card, F.lit("0")))), F.lit(10))
    # A mail address keeps its top-level domain.
    mail = F.concat(reshaped(longer(F.regexp_extract(value, r"(?s)\A(.*)\.", 1)), seed), F.regexp_extract(value, r"\.[^.]*\z", 0))
    given = F.lit("")
    for (woman, latin), names in GIVEN_NAMES.items():
        script = value.rlike(r"\A\p{IsLatin}")
        name = F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64(seed), F.lit(len(names))) + 1).cast("int"))
        given = F.when((kind == (WOMAN if woman else MAN)) & (script if latin else ~script), name).otherwise(given)
    # Given names that are taken get a second part.
    given = F.when((given != "") & (turn > 0), F.concat(given, F.lit("-"), other)).otherwise(given)
    return (
        F.when(value.rlike(rf"\A{MAIL}\z"), mail)
        .when(value.rlike(rf"\A{ADDRESS}\z"), F.concat_ws(".", *(octet.cast("string") for octet in octets)))
        .when(value.rlike(rf"\A{CARD}\z"), F.concat(card, last.cast("string")))
        .when(value.rlike(r"\A\+"), F.concat(F.regexp_extract(value, r"\A\+\d{1,3}", 0), F.regexp_replace(other, r"\A\+\d{1,3}", "")))
        .when(value.rlike(r"\A(?:AKIA|ASIA|gh[po]_|[sp]k[-_])"), F.concat(F.substr(value, F.lit(1), F.lit(3)), F.substr(other, F.lit(4))))
        .when(given != "", given)
        .otherwise(other)
    )


def assign_surrogates(found: DataFrame, secret: str) -> DataFrame:
    """``match``, ``kind`` and the ``replacement`` for every distinct ``match`` and ``kind``.

    Entities get a surrogate that is neither another entity's nor itself a real entity.
    """
    context = F.regexp_extract("match", CONTEXT, 0)
    matches = found.select("match", "kind").distinct().select(
        "match", "kind", context.alias("context"), F.substr("match", F.length(context) + 1).alias("value")
    )
    matches = saved(matches, "matches")
    entities = matches.select("value", "kind").distinct().withColumn("turn", F.lit(0))
    entity = F.struct("value", "kind")
    while True:
        seed = F.sha2(F.concat_ws("\n", F.lit(secret), F.col("turn"), "value"), 256)
        new = surrogate(F.col("kind"), F.col("value"), F.col("turn"), seed)
        entities = saved(entities.select("value", "kind", "turn", new.alias("surrogate")), "surrogates")
        # The first entity with a surrogate keeps it, unless there is a real entity like it.
        owner = entities.groupBy("surrogate").agg(F.min(entity).alias("owner"), F.count("*").alias("n"))
        real = entities.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        clashes = owner.join(real, "surrogate", "left").where("n > 1 or real")
        if clashes.isEmpty():
            break
        again = (F.col("owner") != entity) | F.col("real")
        entities = entities.join(clashes, "surrogate", "left").select(
            "value", "kind", (F.col("turn") + F.coalesce(again, F.lit(False)).cast("int")).alias("turn")
        )
    return matches.join(entities.select("value", "kind", "surrogate"), ["value", "kind"]).select(
        "match", "kind", F.concat("context", "surrogate").alias("replacement")
    )


def replace_private_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with the entities in ``text`` replaced; all other columns, and all rows, stay as they are.

    ``secret`` is the key of the surrogates: another key gives others.  A null text stays
    null, and a text without entities stays as it is.  Repeated texts get the same
    surrogates.  An empty table gives an empty result.
    """
    key = F.md5("text")
    of_text, new = unused_name(docs, "key"), unused_name(docs, "replacements")
    # Entities are found by the pattern that later cuts the text, so that each match has a surrogate.
    pattern = entity_pattern(F.col("text"))
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    names = name_words(F.col("text"))
    others = F.transform(F.array_except(matches, names["match"]), lambda match: F.struct(match.alias("match"), F.lit("").alias("kind")))
    found = saved(
        docs.select(key.alias(of_text), F.explode(F.concat(others, names)).alias("found"))
        .groupBy(of_text, F.col("found.match").alias("match")).agg(F.min("found.kind").alias("kind")),
        "entities",
    )
    # Written before the join below, so that Spark can split the rows of a text with many copies.
    replacements = saved(
        found.join(assign_surrogates(found, secret), ["match", "kind"])
        .groupBy(of_text).agg(F.map_from_entries(F.collect_list(F.struct("match", "replacement"))).alias(new)),
        "replacements",
    )
    # What stands between the matches, each piece followed by the replacement of the match behind it.
    behind = F.transform(matches, lambda match: F.coalesce(F.element_at(new, match), match))
    pieces = F.zip_with(F.split("text", pattern, -1), behind, lambda piece, match: F.concat(piece, F.coalesce(match, F.lit(""))))
    text = F.when(F.col(new).isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    joined = docs.withColumn(of_text, key).join(replacements, of_text, "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` with personal data replaced, by the key in ``SURROGATE_KEY``."""
    return replace_private_data(read_table(spark, root, "documents"), os.environ.get(KEY_VARIABLE, ""))
