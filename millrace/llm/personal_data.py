"""Find and redact personal data.

Exact patterns with checks (part sizes, checksum, digit counts) give the base
spans.  On top of them, loose generators propose every number and address-like
stretch; gradient-boosted trees score the proposals by format and context, and a
threshold calibrated on held-out proposals selects more spans.  The trees are
turned into column expressions, so a corpus is scored in one pass with built-in
functions: no shuffle, no join and no code outside the JVM.

Positions are code points, the end is exclusive.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import running_ends

KINDS = ("email", "ip", "card", "phone")

#: What each kind looks like.  Possessive repeats keep long runs linear; a match
#: can only start where no longer one would have started, or where the last ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A quick test that every text with such data passes.
HINTS = {
    "email": lambda text: F.contains(text, F.lit("@")),
    "ip": lambda text: text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    "card": lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"),
    "phone": lambda text: F.contains(text, F.lit("+")),
}
#: Loose proposals: anything with several digits, and anything around an at sign.
LOOSE_NUMBER = r"(?<![A-Za-z0-9.])[+(]?[0-9](?:[\x20().,/:-]{0,2}[0-9])++(?![A-Za-z0-9])"
LOOSE_ADDRESS = r"(?<![^\s\"'<(])[^\s@\"'<(]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)[^\s@\"'>)]{1,255}+"
CONTEXT_CHARS = 24
#: Numbers with fewer digits are mostly versions, years and amounts.
LONG_DIGITS = 9
#: Local phone numbers have 7 or 8 digits in groups like these; two years do not count.
LOCAL_GROUPS = (r"(?!(?:19|20)[0-9]{2}[\x20.-]?(?:19|20)[0-9]{2}(?![0-9]))(?:[0-9]{3,4}[\x20.-]?[0-9]{4}"
                r"|[0-9]{3}(?:[\x20.-][0-9]{2}){2}|[0-9]{2}(?:[\x20.-][0-9]{2}){3})(?![0-9]|[.-][0-9])")
PHONE_WORDS = r"(?i:\b(?:tel|telephone|phone|call|fax|mobile)\b)"
#: A local number right behind such a word is one whatever else the corpus holds.
LOCAL_NUMBER = (r"(?=[0-9])(?<=" + PHONE_WORDS + r"(?:\x20(?:no|number|us|me|at|on|is)\b)?[.:]?\x20?)"
                + LOCAL_GROUPS)
CONTACT_WORDS = r"(?i)\b(?:tel|phone|call|fax|mobile|card|account|iban|visa|ip|host|mail|e-mail|contact)\b"

FEATURES = ("digits", "length", "groups", "longest_group", "dots", "plus", "brackets", "at_sign", "contact_word",
            "quoted", "local_groups")


class Redactor(NamedTuple):
    """Boosted trees as (weight, nested splits) and the calibrated threshold."""

    trees: list
    threshold: float


def with_matches(docs: DataFrame, name: str, pattern: str, hint: Column, text: str = "text") -> DataFrame:
    """Add ``name``: an array of (start, end, value) of all matches in a text."""
    value, gap, ends = f"{name}_value", f"{name}_gap", f"{name}_end"
    none = F.array().cast("array<string>")
    found = F.coalesce(hint, F.lit(False))
    docs = docs.withColumn(value, F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none))
    docs = docs.withColumn(gap, F.when(F.size(value) > 0, F.split(text, pattern, -1)).otherwise(none))
    lengths = F.zip_with(F.slice(gap, F.lit(1), F.size(value)), F.col(value),
                         lambda before, match: (F.length(before) + F.length(match)).cast("bigint"))
    docs = docs.withColumn(ends, F.when(F.size(value) > 0, running_ends(lengths)).otherwise(
        F.array().cast("array<bigint>")))
    spans = F.zip_with(ends, value, lambda end, match: F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("value")))
    return docs.withColumn(name, spans).drop(value, gap, ends)


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def worth(digit: Column, position: Column) -> Column:
        doubled = digit.cast("int") * F.when(position % 2 == 1, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), worth)
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def small_part(part: Column) -> Column:
    """Whether a run of digits is at most 255; leading zeros do not count."""
    digits = F.ltrim(part, F.lit("0"))
    return (F.length(digits) < 3) | ((F.length(digits) == 3) & (digits <= "255"))


def passes(kind: str, value: Column) -> Column:
    """The check that a match of a kind must pass."""
    count = F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), small_part)
    if kind == "card":
        return F.when(count.between(12, 19), luhn(F.regexp_replace(value, "[^0-9]", ""))).otherwise(F.lit(False))
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def checked_spans(kind: str) -> Column:
    rank = KINDS.index(kind)
    kept = F.filter(f"{kind}_spans", lambda span: passes(kind, span["value"]))
    return F.transform(kept, lambda span: F.struct(
        span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end")))


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Add ``base_spans``, sorted by start and kind: (start, rank, end) with the
    kind's place in ``KINDS`` as rank.  A NULL text has none."""
    for kind in KINDS:
        docs = with_matches(docs, f"{kind}_spans", PATTERNS[kind], HINTS[kind](F.col("text")))
    return (docs.withColumn("base_spans", F.array_sort(F.concat(*map(checked_spans, KINDS))))
            .drop(*(f"{kind}_spans" for kind in KINDS)))


def with_proposals(docs: DataFrame) -> DataFrame:
    """Add ``proposals``: loose spans that no base span overlaps or equals one,
    with their features; and ``local_numbers``, those right behind a phone word."""
    text = F.col("text")
    docs = with_matches(docs, "numbers", LOOSE_NUMBER, text.rlike("[0-9][^A-Za-z]?[0-9]"))
    docs = with_matches(docs, "addresses", LOOSE_ADDRESS,
                        F.contains(text, F.lit("@")) | text.rlike(r"[\[(]at[\])]"))
    docs = with_matches(docs, "local_numbers", LOCAL_NUMBER, text.rlike(PHONE_WORDS + r"[^0-9]{0,24}[0-9]{2}"))

    def described(span: Column) -> Column:
        value, before = span["value"], F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        context = F.substring(text, (before + 1).cast("int"), (span["start"] - before).cast("int"))
        groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
        number = {
            "digits": F.length(F.regexp_replace(value, "[^0-9]", "")),
            "length": F.length(value),
            "groups": F.size(groups),
            "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
            "dots": F.length(value) - F.length(F.replace(value, F.lit("."), F.lit(""))),
            "plus": F.contains(value, F.lit("+")),
            "brackets": value.rlike("[()]"),
            "at_sign": value.rlike(r"@|[\[(]at[\])]"),
            "contact_word": context.rlike(CONTACT_WORDS),
            "quoted": context.rlike("[\"'=]\\s*$"),
            "local_groups": value.rlike("^" + LOCAL_GROUPS + "$") & value.rlike("[^0-9]"),
        }
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        *(number[name].cast("double").alias(name) for name in FEATURES))
    base = F.col("base_spans")
    proposed = F.filter(F.concat("numbers", "addresses"), lambda span: ~F.exists(base, lambda known: (
        (known["start"] < span["end"]) & (span["start"] < known["end"])
        & ~((known["start"] == span["start"]) & (known["end"] == span["end"])))))
    apart = F.filter("local_numbers", lambda span: ~F.exists(base, lambda known: (
        (known["start"] < span["end"]) & (span["start"] < known["end"]))))
    return (docs.withColumn("proposals", F.transform(proposed, described)).withColumn("local_numbers", apart)
            .drop("numbers", "addresses"))


def _nested(node) -> tuple | float:
    """A fitted tree as (feature, threshold, left, right) or a leaf's value."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _nested(node.leftChild()), _nested(node.rightChild())


def _tree_value(tree: tuple | float, row: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    feature, threshold, left, right = tree
    return F.when(row[FEATURES[feature]] <= threshold, _tree_value(left, row)).otherwise(_tree_value(right, row))


def boosted_score(trees: list, row: Column) -> Column:
    """Sum of the trees: above 0 speaks for personal data."""
    return reduce(lambda total, one: total + F.lit(one[0]) * _tree_value(one[1], row), trees, F.lit(0.0))


def fit(docs: DataFrame, sample_docs: int = 20_000, precision: float = 0.995, trees: int = 8, depth: int = 3,
        seed: int = 5) -> Redactor | None:
    """Train on the proposals of at most about ``sample_docs`` documents.

    Proposals that are base spans or local phone numbers behind a phone word are
    examples of personal data.  Examples of other text have under nine digits and no
    at sign (versions, years, amounts), unless seven or eight digits stand near a
    contact word or in groups like a phone number's.  The rest is what the trees
    decide on later.  On a held-out third, the
    threshold lies just below the lowest score from which ``precision`` of the
    examples are personal data.  None if the sample lacks either kind of example.
    """
    total = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_docs / max(total, 1)), seed)
    same = lambda span: (span["start"] == F.col("one.start")) & (span["end"] == F.col("one.end"))
    known = F.exists("base_spans", same) | F.exists("local_numbers", same)
    examples = (with_proposals(with_base_spans(sample))
                .select("base_spans", "local_numbers", F.explode("proposals").alias("one"))
                .select("one.*", known.cast("double").alias("label"))
                .where(f"label = 1 or (digits < {LONG_DIGITS} and at_sign = 0 "
                       "and not (digits >= 7 and (contact_word = 1 or local_groups = 1)))")
                .withColumn("held", F.pmod(F.xxhash64("start", "end", *FEATURES), F.lit(3)) == 0))
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples).persist()
    try:
        counts = {row["label"]: row["count"] for row in examples.where("not held").groupBy("label").count().collect()}
        if len(counts) < 2:
            return None
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, maxBins=32).fit(examples.where("not held"))
        fitted = [(weight, _nested(tree._java_obj.rootNode()))
                  for weight, tree in zip(model.treeWeights, model.trees)]
        row = F.struct(*FEATURES)
        scores = (examples.where("held").groupBy(F.round(boosted_score(fitted, row), 6).alias("score"))
                  .agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect())
    finally:
        examples.unpersist()
    threshold, right, seen = 0.0, 0.0, 0
    lower = [found["score"] for found in scores[1:]] + [0.0]
    for found, next_lower in zip(scores, lower):
        right, seen = right + found["right"], seen + found["all"]
        if found["score"] > 0 and right >= precision * seen:
            threshold = max(0.0, (found["score"] + next_lower) / 2)
    return Redactor(fitted, threshold if scores else 0.0)


def with_spans(docs: DataFrame, redactor: Redactor | None) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, the base ones and those added."""
    docs = with_base_spans(docs)
    kind = {name: F.lit(rank) for rank, name in enumerate(KINDS)}

    def rank(row: Column) -> Column:
        return (F.when(row["at_sign"] == 1, kind["email"]).when((row["dots"] == 3) & (row["groups"] == 4), kind["ip"])
                .when((row["digits"] >= 12) & (row["plus"] == 0), kind["card"]).otherwise(kind["phone"]))
    added = F.transform("local_numbers", lambda span: F.struct(
        span["start"].alias("start"), kind["phone"].alias("rank"), span["end"].alias("end")))
    if redactor is not None:
        chosen = F.filter("proposals", lambda row: boosted_score(redactor.trees, row) > redactor.threshold)
        added = F.concat(added, F.transform(chosen, lambda row: F.struct(
            row["start"].alias("start"), rank(row).alias("rank"), row["end"].alias("end"))))
    known = F.transform("base_spans", lambda span: F.struct(span["start"], span["end"]))
    new = F.filter(added, lambda span: ~F.array_contains(F.col("base_places"), F.struct(span["start"], span["end"])))
    return (with_proposals(docs).withColumn("base_places", known)
            .withColumn("spans", F.array_sort(F.array_distinct(F.concat("base_spans", new))))
            .drop("proposals", "local_numbers", "base_places"))


def of_kind(kind: str):
    """Test whether a span is of a kind."""
    rank = KINDS.index(kind)
    return lambda span: span["rank"] == rank


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(names, span["rank"] + 1), span["start"].cast("string"), span["end"].cast("string"))), ",")


def redact(docs: DataFrame, redactor: Redactor | None) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in brackets.

    A span that starts inside an earlier one only lengthens what is removed.
    """
    columns = docs.columns
    spans = F.col("spans")
    found = with_spans(docs, redactor).withColumn("reach", F.when(F.size(spans) > 0, F.transform(
        spans, lambda span, i: F.array_max(F.transform(F.slice(spans, F.lit(1), i + 1), lambda s: s["end"])))))
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def part(span: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(0)).otherwise(F.get("reach", i - 1))
        return F.when(span["start"] >= before, F.concat(
            F.substring("text", (before + 1).cast("int"), (span["start"] - before).cast("int")),
            F.element_at(names, span["rank"] + 1))).otherwise(F.lit(""))
    rest = F.substring("text", (F.element_at("reach", -1) + 1).cast("int"), F.length("text"))
    text = F.when(F.size("spans") > 0, F.concat(F.array_join(F.transform("spans", part), ""), rest)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*columns)
