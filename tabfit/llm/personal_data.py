"""Personal data: rules for four kinds, and gradient-boosted trees for what the rules miss.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers.
Broad generators propose further spans, which may overlap: runs of digits,
anything around an at sign, long opaque keys.  Boosted trees score them by
format and context.  They learn from the spans that the rules confirm; a
threshold is set on candidates left out of the fit.

All of it runs as DataFrame expressions.  Repeated groups in the patterns are
written as character classes with look-behind, which match the same strings
but need no stack, so very long runs are safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.common import saved, text_of

#: Kinds that the rules find, in the order in which equal starts are listed, and the proposed ones after them.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@(?=[A-Za-z0-9-]+\.[A-Za-z0-9-])[A-Za-z0-9-](?:[A-Za-z0-9.-](?<!\.\.))*(?<!\.)",
    "ip": r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[0-9 -](?<![ -][ -]))*[0-9]",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "address": r"(?:\G|(?<![^\s@]))[^\s@]+@[^\s@]+",
    "number": r"[0-9](?:[0-9 ()./-](?<![ ()./-]{3}))*[0-9]",
    "key": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}",
}
KINDS = [*RULES, *PROPOSALS]
#: A text without these has no match, which is quicker to see than by the pattern.
NEEDS = {"email": "@", "address": "@", "phone": "\\+[0-9]"}
#: Characters of context before and after a span.
BEFORE, AFTER = 16, 2
#: Fewest digits of a proposed number.
LEAST_DIGITS = 7


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a kind: their value, the characters since the last match, and the context around them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    each = F.transform(found, lambda value, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), value.alias("value"), F.length(F.get(gaps, i)).alias("gap"),
        F.right(F.get(gaps, i), F.lit(BEFORE)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(AFTER)).alias("after")))
    return F.when(F.rlike(text, F.lit(NEEDS.get(kind, "[0-9]"))), each)


def _digits(value: Column) -> Column:
    return F.length(value) - F.length(F.translate(value, "0123456789", ""))


def _confirmed(kind: Column, value: Column) -> Column:
    """Whether a match of a rule also passes the checks of its kind."""
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255))
    digits, plain = _digits(value), F.translate(value, " -", "")
    is_ = lambda name: kind == KINDS.index(name)
    return (F.when(is_("email"), True).when(is_("ip"), small)
            .when(is_("card"), digits.between(12, 19) & F.when(digits.between(12, 19), F.call_function("luhn_check", plain)).otherwise(False))
            .when(is_("phone"), digits.between(9, 15)).otherwise(False))


def _features(value: Column, before: Column, after: Column) -> Column:
    """Format and context of a span as an array of numbers."""
    count = lambda characters: F.length(value) - F.length(F.translate(value, characters, ""))
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    previous = F.lower(before)
    values = [F.length(value), _digits(value), count("."), count(" -()/"), count("@"), _digits(value) / F.length(value),
              flag(F.right(before, F.lit(1)) == "+"), flag(F.rlike(before, F.lit(r"[\p{L}]$"))), flag(F.rlike(after, F.lit(r"^[\p{L}]"))),
              flag(F.rlike(previous, F.lit(r"(?:tel|phone|fax|call|mobil)\W*$"))), flag(F.rlike(previous, F.lit(r"(?:mail|contact)\W*$"))),
              flag(F.rlike(previous, F.lit(r"(?:version|v|no|nr|page|chapter|section|isbn)\W*$"))), flag(F.rlike(before, F.lit(r"[$€£=#]\s*[\"']?$"))),
              flag(F.rlike(value, F.lit(r"^(?:19|20)[0-9]{2}[-/.][0-9]{1,2}[-/.][0-9]{1,2}")))]
    return F.array(*[v.cast("double") for v in values])


@dataclass
class Redactor:
    """Fitted trees and the least probability at which a proposed span is redacted."""

    trees: Model
    threshold: float


def fit(candidates: DataFrame, precision: float) -> Redactor | None:
    """Fit the trees on all proposals (features, known) and calibrate them.

    A quarter is left out of the fit.  The threshold is the lowest at which
    spans at or above it are personal data in at least ``precision`` of those.
    None if there are no examples of both kinds or no threshold is precise enough.
    """
    examples = candidates.select(array_to_vector("features").alias("features"), F.col("known").cast("double").alias("label"),
                                 (F.pmod(F.xxhash64("row", "start"), F.lit(4)) == 0).alias("held_out"))
    n, good = examples.where("not held_out").agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        return None
    trees = GBTClassifier(maxIter=12, maxDepth=3, seed=1).fit(examples.where("not held_out"))
    scores = (_scored(trees, examples.where("held_out")).groupBy(F.floor(F.col("probability") * 100).alias("percent"))
              .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("percent")).collect())
    threshold, right, total = None, 0.0, 0
    for r in scores:
        right, total = right + r.good, total + r.n
        if right >= precision * total:
            threshold = r.percent / 100
    return None if threshold is None else Redactor(trees, threshold)


def _scored(trees: Model, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("probability", vector_to_array("probability")[1]).drop("rawPrediction", "prediction")


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.9) -> DataFrame:
    """The spans of personal data in every row of ``docs``.

    Returns per row: ``id`` and ``spans``, an array of (start, rank, end, kind,
    rule) in order of start and then kind.  Positions count code points, the end
    excluded.  ``rule`` tells spans found by the rules, which always stay, from
    proposals that the trees redact; those never overlap a rule's span.  Null
    and empty texts have no spans; repeated rows each get their own; other
    columns are not read.  No rows in, no rows out.
    """
    text = text_of(text_col)
    matches = [F.coalesce(_matches(text, kind, pattern), F.array()) for kind, pattern in (RULES | PROPOSALS).items()]
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.concat(*matches).alias("found")), "pii-matches")

    in_text = Window.partitionBy("row", "kind").orderBy("i")
    found = rows.select("row", F.inline("found")).withColumn("end", F.sum(F.col("gap") + F.length("value")).over(in_text))
    found = found.withColumn("start", F.col("end") - F.length("value")).withColumn("rule", _confirmed(F.col("kind"), F.col("value")))
    proposed = F.col("kind") >= len(RULES)
    fine = F.when(F.col("kind") == KINDS.index("number"), _digits(F.col("value")) >= LEAST_DIGITS) \
        .when(F.col("kind") == KINDS.index("key"), _digits(F.col("value")).between(4, F.length("value") - 1)).otherwise(True)
    by_start = Window.partitionBy("row").orderBy("start")
    reach = F.max(F.when(F.col("rule"), F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(F.col("rule"), F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    known = F.coalesce((reach > F.col("start")) | (ahead < F.col("end")), F.lit(False))
    spans = saved(found.where(F.col("rule") | (proposed & fine)).withColumn("known", known).select(
        "row", "kind", "start", "end", "rule", "known", _features(F.col("value"), F.col("before"), F.col("after")).alias("features")), "pii-spans")

    proposals = spans.where("not rule")
    redactor = fit(proposals, precision)
    chosen = spans.where("rule").select("row", "kind", "start", "end", "rule")
    if redactor is not None:
        new = _scored(redactor.trees, proposals.where("not known").withColumn("features", array_to_vector("features")))
        chosen = chosen.union(new.where(F.col("probability") >= redactor.threshold).select("row", "kind", "start", "end", "rule"))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    listed = chosen.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", F.col("kind").alias("rank"), "end", name.alias("kind"), "rule"))).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return rows.select("row", "id").join(listed, "row", "left").select("id", F.coalesce("spans", none).alias("spans"))
