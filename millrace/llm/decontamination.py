"""Find benchmark text in training documents with a positional inverted index.

The index stores where the benchmark's terms stand in every document.  A phrase
is looked up from its rarest terms: their posting lists, each shifted by the
term's offset in the phrase, are intersected, and what is left is compared with
the document word by word.  Everything runs as built-in functions and joins.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.rows import with_row_key
from millrace.session import materialize

#: Everything that is no digit, no letter and not beyond ASCII parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10


def words_of(text: Column) -> Column:
    """Words in order, with A-Z in lower case; none for NULL."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(``item_id``, ``phrase``) per run of ``size`` words of every item.

    An item with fewer words, but not none, is one phrase as a whole.
    """
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return (items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda at: F.slice(words, at, F.lit(size)))).alias("phrase"))
            .distinct())


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings (``term``, ``row_key``, ``row_check``, ``position`` from 0), stored once.

    With ``terms`` (a column ``term``), only those terms are indexed, which loses
    nothing to a search for them.
    """
    postings = (with_row_key(docs.select("doc_id", "text"))
                .select("row_key", "row_check", F.posexplode(words_of(F.col("text"))).alias("position", "term")))
    if terms is not None:
        postings = postings.join(terms, "term", "left_semi")
    return materialize(postings, "postings")


def search_plan(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Each phrase with the offsets of its two rarest terms.

    Phrases with a term that no document has are left out: they occur nowhere.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    placed = (phrases.select("phrase", F.posexplode("phrase").alias("offset", "term"))
              .groupBy("phrase", "term").agg(F.min("offset").alias("offset"))
              .join(counts, "term", "left"))
    ranked = placed.groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "offset", "term")))
        .alias("terms"))
    return (ranked.where(F.col("terms")[0]["postings"] > 0)
            .select("phrase", F.col("terms")[0]["term"].alias("rarest"), F.col("terms")[0]["offset"].alias("rarest_at"),
                    F.get("terms", F.lit(1))["term"].alias("second"), F.get("terms", F.lit(1))["offset"].alias("second_at")))


def intersect(index: DataFrame, plan: DataFrame) -> DataFrame:
    """Places (``row_key``, ``row_check``, ``start``, ``phrase``) where the shifted
    lists of a phrase's two rarest terms meet."""
    plan = materialize(plan, "phrase-plan")
    first = (index.join(plan, F.col("term") == F.col("rarest"))
             .select("row_key", "row_check", (F.col("position") - F.col("rarest_at")).alias("start"),
                     "phrase", "second", "second_at").where("start >= 0"))
    first = materialize(first, "phrase-starts")
    seconds = plan.select(F.col("second").alias("term")).where("term is not null").distinct()
    others = index.join(materialize(seconds, "second-terms"), "term", "left_semi").select(
        F.col("row_key").alias("key"), F.col("row_check").alias("check"), "term", "position")
    both = first.join(others, (F.col("row_key") == F.col("key")) & (F.col("row_check") == F.col("check"))
                      & (F.col("second") == F.col("term"))
                      & (F.col("start") + F.col("second_at") == F.col("position")), "left_semi")
    return both.unionByName(first.where("second is null")).select("row_key", "row_check", "start", "phrase")


def phrase_matches(docs: DataFrame, index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold a phrase: keys, and ``found`` with every exact
    occurrence as (start, end, phrase), in words, end exclusive."""
    places = intersect(index, search_plan(phrases, index))
    by_row = places.groupBy("row_key", "row_check").agg(F.collect_set(F.struct("start", "phrase")).alias("places"))
    texts = with_row_key(docs.select("doc_id", "text")).select("row_key", "row_check", "text")
    found = F.filter("places", lambda place: F.slice(
        F.col("words"), place["start"] + 1, F.size(place["phrase"])) == place["phrase"])
    return (texts.join(by_row, ["row_key", "row_check"]).withColumn("words", words_of(F.col("text")))
            .select("row_key", "row_check", F.transform(found, lambda place: F.struct(
                place["start"].alias("start"), (place["start"] + F.size(place["phrase"])).alias("end"),
                place["phrase"].alias("phrase"))).alias("found"))
            .where(F.size("found") > 0).dropDuplicates(["row_key", "row_check"]))


def proximity_matches(index: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    """Where both terms of a pair (``left``, ``right``) stand within ``distance`` words.

    Lists are met by stretches of ``distance`` words, each with its neighbours, so
    no list is compared with another as a whole.
    """
    stretch = F.floor(F.col("position") / distance)
    left = (index.join(pairs, F.col("term") == F.col("left"))
            .select("row_key", "row_check", "left", "right", F.col("position").alias("left_at"),
                    F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch")))
    right = index.select(F.col("row_key").alias("key"), F.col("row_check").alias("check"), "term",
                         F.col("position").alias("right_at"), stretch.alias("at"))
    near = ((F.col("row_key") == F.col("key")) & (F.col("row_check") == F.col("check")) & (F.col("right") == F.col("term"))
            & (F.col("stretch") == F.col("at")) & (F.abs(F.col("left_at") - F.col("right_at")) <= distance)
            & (F.col("left_at") != F.col("right_at")))
    return left.join(right, near).select("row_key", "row_check", "left", "right", "left_at", "right_at").distinct()


def words_hit(found: Column) -> Column:
    """Number of words inside any of the occurrences."""
    def add(state: Column, place: Column) -> Column:
        start = F.greatest(place["start"], state["reach"])
        return F.struct((state["total"] + F.greatest(place["end"] - start, F.lit(0))).alias("total"),
                        F.greatest(place["end"], state["reach"]).alias("reach"))
    return F.aggregate(F.array_sort(found), F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach")), add,
                       lambda state: state["total"]).cast("bigint")


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``item_ids``, sorted as strings.

    A word is hit if it lies in any occurrence of a benchmark window.  A NULL or
    empty text has no words; items without words match nothing.
    """
    windows = materialize(benchmark_windows(items, size), "benchmark-windows")
    terms = materialize(windows.select(F.explode("phrase").alias("term")).distinct(), "benchmark-terms")
    phrases = windows.select("phrase").distinct()
    matches = materialize(phrase_matches(docs, build_index(docs, terms), phrases), "benchmark-matches")
    items_found = (matches.select("row_key", "row_check", F.explode(F.array_distinct(
        F.transform("found", lambda place: place["phrase"]))).alias("phrase"))
        .join(windows, "phrase").groupBy("row_key", "row_check")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    hits = matches.select("row_key", "row_check", words_hit(F.col("found")).alias("n_hit")).join(
        items_found, ["row_key", "row_check"])
    return (with_row_key(docs).withColumn("n_words", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"))
            .join(hits, ["row_key", "row_check"], "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("bigint")))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
            .drop("row_key", "row_check"))
