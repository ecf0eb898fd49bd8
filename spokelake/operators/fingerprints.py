"""Detect duplicate multi-line texts without concatenating their lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokelake.operators.lookup import LookupTable
from spokelake.operators.sequences import with_row_position
from spokelake.workspace import materialize

_HEX_DIGITS_PER_WORD = 15
_FINGERPRINT_WORDS = 3


def fingerprint_duplicate_candidates(
    lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a ``fingerprint`` for each possible duplicate. Equal fingerprints mean equal content.

    ``lines`` has the ``keys`` identifying a text, ``line_no`` and ``line``. A cheap
    order-independent checksum rules out most texts without shuffling the lines. For the remaining
    candidates, each line is hashed with its position using SHA-256, truncated to 180 bits. The
    hashes are combined with XOR, which allows partial aggregation.
    """
    checksum = F.xxhash64(
        F.count("*"), F.sum(F.octet_length("line")), F.bit_xor(F.xxhash64("line"))
    )
    checksums = materialize(lines.groupBy(*keys).agg(checksum.alias("summary")))
    duplicate_checksums = (
        checksums.groupBy("summary")
        .count()
        .filter(F.col("count") > 1)
        .select("summary")
    )
    candidates = LookupTable.of(
        LookupTable.of(duplicate_checksums)
        .join(checksums, "summary", "left_semi")
        .select(*keys)
    )

    digests = candidates.join(lines, keys, "left_semi").select(
        *keys, "line_no", F.sha2("line", 256).alias("digest")
    )
    positional_digests = with_row_position(digests, keys, "line_no").withColumn(
        "digest", F.sha2(F.concat_ws(":", "position", "digest"), 256)
    )
    words = [
        F.conv(
            F.substring(
                "digest", 1 + word * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD
            ),
            16,
            10,
        )
        for word in range(_FINGERPRINT_WORDS)
    ]
    fingerprint = F.concat_ws(":", *[F.bit_xor(word.cast("long")) for word in words])
    return positional_digests.groupBy(*keys).agg(fingerprint.alias("fingerprint"))
