"""Exact nearest-match search by edit distance, without an all-pairs comparison.

Given k + 1 non-overlapping n-grams of a query, any k edits leave at least one intact, so only
strings containing one of them are candidates. Any such n-grams will do, so the rarest are chosen:
a frequent substring, such as " Ave" or a common prefix, is then never looked up, and a misspelled
one produces no candidates. The edit threshold grows by one per round, so a query with a close match
is never compared with the many strings that are slightly further away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake.operators.frames import repartition_across_cores, union_all
from spokelake.operators.lookup import LookupTable
from spokelake.workspace import materialize

_NGRAM_SIZES = (1, 2, 4, 8)
# Upper bounds on an n-gram's document frequency. The first that leaves enough n-grams is used.
_FREQUENCY_THRESHOLDS = (0, *(4**power for power in range(10)), 2**62)


def find_closest_matches(
    queries: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    """Match each distinct ``query`` to every distinct ``known`` string with the fewest ``edits``.

    An edit inserts, deletes or replaces one code point. Queries with no match within ``max_edits``
    are omitted.
    """
    is_exact_match = F.col("query") == F.col("known")
    matches = [queries.join(known, is_exact_match).withColumn("edits", F.lit(0))]

    known = known.withColumn("known_id", F.xxhash64("known"))
    fuzzy_queries = queries.join(known, is_exact_match, "left_anti").withColumn(
        "query_id", F.sha2("query", 256)
    )
    # Queries too short to split get empty n-grams, which match the short strings within range.
    queries_with_ngrams = _with_ngrams(
        repartition_across_cores(fuzzy_queries, "query"),
        "query",
        max_edits,
        max_edits + 1,
    )
    query_ngrams = LookupTable.of(
        queries_with_ngrams.select("query_id", F.inline_outer("pieces"))
    )
    known_ngrams = _with_ngrams(
        repartition_across_cores(known, "known_id"), "known", 2 * max_edits, 1
    ).selectExpr(
        "known_id",
        "size(letters) AS size",
        "explode(array_distinct(pieces.piece)) AS piece",
    )
    postings = materialize(query_ngrams.join(known_ngrams, "piece", "left_semi"))
    pending = materialize(
        fuzzy_queries.join(
            _count_ngram_frequencies(query_ngrams.rows, postings), "query_id"
        )
    )

    for edits in range(1, max_edits + 1):
        probe_ngram = F.explode(_select_rarest_ngrams(edits + 1)).alias("piece")
        probes = LookupTable.of(
            repartition_across_cores(pending, "query").select("query", probe_ngram),
            count=F.count("*"),
        )
        if not probes.metrics["count"]:
            break
        candidates = (
            probes.join(postings, "piece", "inner")
            .filter(F.abs(F.char_length("query") - F.col("size")) <= edits)
            .join(known, "known_id")
        )
        within_threshold = candidates.filter(
            F.levenshtein("query", "known", edits) >= 0
        )
        new_matches = materialize(within_threshold.select("query", "known").distinct())
        matches.append(new_matches.withColumn("edits", F.lit(edits)))
        pending = pending.join(new_matches, "query", "left_anti")
    return union_all(match.select("query", "known", "edits") for match in matches)


def _with_ngrams(
    df: DataFrame, text_col: str, max_short_length: int, num_empty: int
) -> DataFrame:
    """Add a string's characters (``letters``) and hashed n-grams with their offsets (``pieces``).

    Strings of at most ``max_short_length`` characters also get ``num_empty`` empty n-grams.
    """
    ngrams_sql = f"""concat(
        flatten(transform(array{_NGRAM_SIZES}, size -> transform(
            filter(sequence(0, size(letters)), start -> start + size <= size(letters)),
            start -> struct(
                start + size AS end, start, xxhash64(slice(letters, start + 1, size)) AS piece)))),
        array_repeat(
            struct(size(letters) AS end, size(letters) AS start, 0L AS piece),
            if(size(letters) <= {max_short_length}, {num_empty}, 0)))"""
    with_chars = df.withColumn(
        "letters", F.regexp_extract_all(text_col, F.lit("(?s)."), 0)
    )
    return with_chars.withColumn("pieces", F.expr(ngrams_sql))


def _count_ngram_frequencies(query_ngrams: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each query's n-grams, sorted by end offset, with document frequency as ``count``."""
    frequencies = query_ngrams.join(
        postings.groupBy("piece").count(), "piece", "left"
    ).fillna({"count": 0})
    sorted_ngrams = F.sort_array(
        F.collect_list(F.struct("end", "start", "piece", "count"))
    )
    return frequencies.groupBy("query_id").agg(sorted_ngrams.alias("pieces"))


def _select_rarest_ngrams(num_ngrams: int) -> Column:
    """Select the rarest non-overlapping n-grams. Greedy selection by earliest end fits the most."""
    greedy_selection_sql = f"""aggregate(
        filter(pieces, piece -> piece.count <= bound),
        slice(pieces, 1, 0),
        (taken, piece) -> if(
            size(taken) < {num_ngrams} AND piece.start >= coalesce(try_element_at(taken, -1).end, 0),
            array_append(taken, piece), taken))"""
    rarest_ngrams_sql = f"""aggregate(
        array{_FREQUENCY_THRESHOLDS}, slice(pieces, 1, 0),
        (taken, bound) -> if(size(taken) = {num_ngrams}, taken, {greedy_selection_sql}))"""
    return F.expr(f"array_distinct({rarest_ngrams_sql}.piece)")
