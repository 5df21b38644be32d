"""Secret scan: credentials in texts, told apart by how many owners carry them.

A credential pasted by many owners is an example from some manual; one that a
single owner carries looks live.  Candidates of the whole corpus are hashed and
counted by distinct repository and owner, and the counts go back to each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import spans
from kerbside.session import materialized

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: A bare token of 20 or more characters; only those with capitals, small letters and digits are candidates.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "token")


def _base_spans(text: Column) -> Column:
    assign = F.filter(spans.matches(text, ASSIGN, "assign"),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    return F.concat(assign, spans.matches(text, ACCESS, "access"), spans.matches(text, HEX, "hex"))


def _bare_tokens(text: Column, known: Column) -> Column:
    def looks_random(s: Column) -> Column:
        return s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]") & s["value"].rlike("[0-9]")

    return spans.apart(F.filter(spans.matches(text, TOKEN, "token"), looks_random), known)


def _secret_value(span: Column) -> Column:
    """The credential itself: of an assignment, what is assigned."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 1)).otherwise(span["value"])


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "source",
                 example_owners: int = 3) -> DataFrame:
    """Spans of credentials in each text, with the number of owners that carry the same value.

    Takes ``doc_id``, ``text`` and the owner and repository columns; returns one
    row per input row: ``doc_id``, ``base`` (assignments, access keys and long
    hexadecimal strings) and ``found`` (those and the bare random-looking tokens
    that are live), each span with ``owners``, ``repositories`` and
    ``live`` (fewer than ``example_owners`` owners).  A null or empty text has
    no spans; a null owner counts as one owner; repeated rows give repeated rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), text.alias("text")) \
        .withColumn("known", _base_spans(F.col("text"))) \
        .select("doc_id", "owner", "repository",
                F.concat("known", _bare_tokens(F.col("text"), F.col("known"))).alias("spans")) \
        .withColumn("row", F.monotonically_increasing_id())
    scanned = materialized(scanned)

    one = scanned.select("row", "doc_id", "owner", "repository", F.explode_outer("spans").alias("span")) \
        .withColumn("digest", F.sha2(_secret_value(F.col("span")), 256))
    # One row per value, owner and repository first: a value pasted everywhere is never gathered in one task.
    holders = one.where("digest is not null").groupBy("digest", "owner", "repository").count()
    by_owner = holders.groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = by_owner.groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))

    span = F.struct("span.start", "span.end", "span.kind", "owners", "repositories",
                    (F.col("owners") < example_owners).alias("live"))
    # Only rows that have spans travel; the others keep their place by the outer join.
    told = one.where("digest is not null").join(spread, "digest").groupBy("row").agg(F.collect_list(span).alias("all"))
    every = F.coalesce(F.col("all"), F.array().cast(told.schema["all"].dataType))
    return scanned.select("row", "doc_id").join(told, "row", "left").select(
        "doc_id",
        F.filter(every, lambda s: s["kind"] != "token").alias("base"),
        F.filter(every, lambda s: (s["kind"] != "token") | s["live"]).alias("found"))
