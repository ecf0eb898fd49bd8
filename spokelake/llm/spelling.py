"""Spelling variant grouping, implemented as a trie traversal with joins.

A state ``(word, position, node, edits)`` means that the word's prefix reaches a trie node with that
many edits. The frontier of states is joined with the trie's edges one level at a time, and a state
that reaches a leaf with exactly one edit has found a neighbour.

Three optimisations limit the frontier size and the number of levels:

- A single edit leaves one half of a word intact (Mihov and Schulz, 2004). Words are therefore
  stored forwards and reversed, and traversal starts half way down, skipping the high-fanout levels.
- There is one trie per word length (``size``). A word searches the trie of its own length for
  substitutions and the next shorter one for deletions. Insertions are symmetric to deletions.
- Edges are path-compressed, so depth depends on the number of branch points, not letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.functions.text import lower_ascii
from spokelake.llm.tables import sanitise_text
from spokelake.operators.frames import union_all
from spokelake.operators.lookup import LookupTable
from spokelake.workspace import materialize, materialize_with_metrics

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
WORD_PATTERN = r"[A-Za-z\u00C0-\u00FF]+"

_NODE_KEY = ["backward", "size", "node"]


def extract_word_occurrences(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` per token, with A-Z lowercased. Null text yields no rows."""
    tokens = F.explode(
        F.regexp_extract_all(sanitise_text(), F.lit(WORD_PATTERN), 0)
    ).alias("run")
    # Fast path: lower() is many times faster than translate(), and equivalent for ASCII.
    is_ascii = F.octet_length("run") == F.length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(lower_ascii("run"))
    return documents.select("doc_id", tokens).select("doc_id", word.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(counts: DataFrame, dominance: float = 2) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    form is its most frequent neighbour, with ties broken by code point order, provided that it is
    at least ``dominance`` times as frequent. Its root is found by following forms transitively.

    ``counts`` must have ``word`` and ``n``; other columns are ignored. Rows with a null or empty
    word, or a null or non-positive count, are dropped. Counts of duplicate words are summed.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    valid_df = counts.select("word", "n").filter("word != '' AND n > 0")
    vocabulary = materialize(valid_df.groupBy("word").agg(F.sum("n").alias("n")))
    symmetric_pairs = (
        "stack(2, word, near, near_n, near, word, n) AS (word, form, form_n)"
    )
    most_frequent = F.min(F.struct(-F.col("form_n"), "form", "form_n"))
    neighbours = (
        find_one_edit_pairs(vocabulary)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), most_frequent.alias("best"))
    )
    dominant = F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best"))
    forms_df = materialize(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            dominant["form"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            dominant["form_n"].alias("form_n"),
        )
    )
    resolved_df = _resolve_roots(forms_df).join(forms_df, "word")
    root = F.coalesce("root", "word").alias("root")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def find_one_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return ``word``, ``n``, ``near`` and ``near_n`` once per pair at edit distance 1."""
    is_leaf = F.length("node") == F.col("size")
    frontier = _initial_states(vocabulary)
    leaf_states = []
    while True:
        states = _advance_frontier(
            frontier, LookupTable.of(_build_trie_edges(frontier))
        )
        states, metrics = materialize_with_metrics(states, walking=F.count_if(~is_leaf))
        frontier = states.filter(~is_leaf).drop("near_n")
        leaf_states.append(states.filter(is_leaf))
        if not metrics["walking"]:
            break
    restore_direction = "if(backward, reverse({0}), {0}) AS {1}".format
    columns = (
        restore_direction("word", "word"),
        "n",
        restore_direction("node", "near"),
        "near_n",
    )
    return union_all(leaf_states).selectExpr(*columns).distinct()


def _initial_states(vocabulary: DataFrame) -> DataFrame:
    """Return the four initial states of each word. A node is identified by its prefix."""
    directions = "stack(2, false, word, true, reverse(word)) AS (backward, word)"
    return (
        vocabulary.selectExpr("n", directions)
        .selectExpr("*", "explode(array(length(word), length(word) - 1)) AS size")
        .selectExpr("*", "int(size div 2) AS position", "0 AS edits")
        .selectExpr("*", "left(word, position) AS node")
    )


def _build_trie_edges(frontier: DataFrame) -> DataFrame:
    """Build the outgoing trie edges of the frontier's nodes.

    A node's subtree holds the words that reached it without an edit. An edge's ``label`` is the
    longest common prefix of the smallest and largest remaining suffix in its branch.
    """
    subtree_words = frontier.filter("edits = 0 AND size = length(word)")
    suffix = F.expr("substr(word, position + 1)")
    branches = subtree_words.groupBy(*_NODE_KEY, F.left(suffix, F.lit(1))).agg(
        F.min(suffix).alias("low"),
        F.max(suffix).alias("high"),
        F.max("n").alias("near_n"),
    )
    char_matches = (
        "zip_with(split(low, ''), split(high, ''), (own, other) -> own = other)"
    )
    label = f"if(low = high, low, left(low, int(array_position({char_matches}, false)) - 1))"
    return branches.selectExpr(*_NODE_KEY, f"{label} AS label", "near_n")


def _advance_frontier(frontier: DataFrame, edges: LookupTable) -> DataFrame:
    """Advance one trie level, keeping the states that can still end with exactly one edit."""
    length_diff = "(length(word) - size)"
    lookahead = f"substr(word, position + 1, length(label) + {length_diff})"
    is_match = "substr(word, position + 1, length(label)) = label"
    # Only the word with the smaller letter follows a substitution, to avoid mirrored duplicates.
    is_edit = f"""edits = 0 AND ({length_diff} = 1 OR {lookahead} < label)
        AND levenshtein({lookahead}, label, 1) = 1"""
    return (
        edges.join(frontier, _NODE_KEY, "inner")
        .filter(f"{is_match} OR ({is_edit})")
        .selectExpr(
            "backward",
            "size",
            "word",
            "n",
            "near_n",
            f"position + length(label) + if({is_match}, 0, {length_diff}) AS position",
            "concat(node, label) AS node",
            f"if({is_match}, edits, 1) AS edits",
        )
        .filter("node != word")
    )


def _resolve_roots(forms_df: DataFrame) -> LookupTable:
    """Find the ``root`` of each ``word`` with a form. Pointer jumping doubles the hops per join."""
    roots = LookupTable.of(
        forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    while True:
        next_hops = roots.derive(
            lambda df: df.selectExpr("word AS root", "root AS further")
        )
        updated_df = next_hops.join(roots.rows, "root").selectExpr(
            "word",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS has_moved",
        )
        updated_roots = LookupTable.of(updated_df, moved=F.count_if("has_moved"))
        roots = updated_roots.derive(lambda df: df.drop("has_moved"))
        if not updated_roots.metrics["moved"]:
            return roots
