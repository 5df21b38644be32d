"""Personal data in texts: fixed forms, and identifiers learnt from the cues before them.

Emails, addresses, cards and phone numbers are found by their form and serve
as seeds.  The words in front of them (``contact:``, ``me at``) are lexical
patterns; patterns and the tokens that follow them form a graph whose
scores are passed back and forth, and tokens that only trusted patterns
introduce are identifiers no fixed form covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import spans
from kerbside.session import materialized

#: A match may begin where the last one ended or where a run of its characters begins: no run is tried twice.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?>(?:\.[A-Za-z0-9-]++){1,200})+")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_PARTS = r"\A0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}\z"
#: Whole chains of 13 to 19 digits; a longer chain is no card and is not tried again from within.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word that holds a digit or an at sign.
TOKEN = rf"(?<![^{spans.SPACE}])[^{spans.SPACE}0-9@]*+[0-9@][^{spans.SPACE}]*+"
#: The last two words before an entity, or the only one, without quotes and brackets that open around the entity.
CUE = rf"((?:[^{spans.SPACE}]++[{spans.SPACE}]++)?[^{spans.SPACE}]*[^{spans.SPACE}\"'(])[{spans.SPACE}\"'(]*$"
#: Marks around a token that make it no other identifier.
AROUND = ".,;:!?\"'()[]{}<>"
KINDS = ("email", "ip", "card", "phone", "id")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the digits' check sum, every second one from the right doubled, ends in 0."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0)))

    def worth(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda total, w: total + w) % 10 == 0


def _base_spans(text: Column) -> Column:
    return F.concat(
        spans.matches(text, EMAIL, "email"),
        F.filter(spans.matches(text, IP, "ip"), lambda s: s["value"].rlike(IP_PARTS)),
        F.filter(spans.matches(text, CARD, "card"), lambda s: _passes_luhn(s["value"])),
        F.filter(spans.matches(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(9, 15)))


def _other_tokens(text: Column, known: Column) -> Column:
    return spans.apart(spans.matches(text, TOKEN, "id"), known)


def _trusted_values(contexts: DataFrame, rounds: int, min_seeds: int, min_score: float) -> DataFrame:
    """Unseen values that patterns of high confidence introduce.

    ``contexts`` has one row per cue and value, and whether the value is a
    seed.  Both the cue and its last word are patterns; one that fewer than
    ``min_seeds`` values follow can never be judged and has no say.  A
    pattern's score is the mean score of its values.  A value that is no seed
    takes the mean of its patterns, of each cue the longest that can be judged,
    unless most of them are followed by too few seeds.  Values whose score has
    reached ``min_score`` are seeds of the next round, so each round can learn
    from what the one before has learnt.
    """
    contexts = contexts.withColumn("word", F.substring_index("cue", " ", -1))
    edges = contexts.select(F.explode(F.array("cue", "word")).alias("pattern"), "value").distinct()
    judged = materialized(edges.groupBy("pattern").count().where(F.col("count") >= min_seeds).select("pattern"))
    edges = materialized(edges.join(judged, "pattern"))
    votes = contexts.join(judged.select(F.col("pattern").alias("cue"), F.lit(True).alias("whole")), "cue", "left") \
        .select(F.when(F.col("whole"), F.col("cue")).otherwise(F.col("word")).alias("pattern"), "value", "seed") \
        .join(judged, "pattern").groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    votes = materialized(votes)
    values = votes.groupBy("value").agg(F.max("seed").alias("known"), F.max("seed").cast("double").alias("score"))
    for _ in range(rounds):
        patterns = edges.join(values, "value").groupBy("pattern").agg(F.avg("score").alias("trust"), F.count_if(F.col("score") >= min_score).alias("seeds"))
        trusted = patterns.where(F.col("seeds") >= min_seeds).select("pattern", "trust")
        passed_on = F.when(F.max("seed"), 1.0).when(2 * F.count("trust") >= F.count(F.lit(1)), F.avg("trust")).otherwise(0.0)
        values = materialized(votes.join(trusted, "pattern", "left").groupBy("value")
                              .agg(F.max("seed").alias("known"), passed_on.alias("score")))
    return values.where(~F.col("known") & (F.col("score") >= min_score)).select("value")


def find_personal_data(docs: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.8) -> DataFrame:
    """Spans of personal data in each text.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``base`` (found by form) and ``found`` (those and the learnt identifiers,
    kind ``id``, wherever they stand).  A pattern counts once ``min_seeds``
    different seeds follow it.  A null or empty text has no spans; repeated rows give repeated rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.select("doc_id", text.alias("text")).withColumn("base", _base_spans(F.col("text"))) \
        .select("doc_id", "base", _other_tokens(F.col("text"), F.col("base")).alias("others")) \
        .withColumn("row", F.monotonically_increasing_id())
    scanned = materialized(scanned)

    cue = F.regexp_replace(F.lower(F.regexp_extract("span.before", CUE, 1)), f"[{spans.SPACE}]+", " ")
    value = F.btrim("span.value", F.lit(AROUND))
    tokens = scanned.select("row", F.explode(F.concat("base", "others")).alias("span")) \
        .select("row", "span", cue.alias("cue"), value.alias("value"), (F.col("span.kind") != "id").alias("seed"))
    contexts = materialized(tokens.where("cue <> ''").groupBy("cue", "value").agg(F.max("seed").alias("seed")))
    trusted = _trusted_values(contexts, rounds, min_seeds, min_score)
    learnt = tokens.where("not seed").join(trusted, "value").groupBy("row").agg(F.collect_list("span").alias("learnt"))
    none = F.array().cast(spans.SPAN)
    return scanned.join(learnt, "row", "left") \
        .select("doc_id", "base", F.concat("base", F.coalesce("learnt", none)).alias("found"))
