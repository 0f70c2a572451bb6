"""Fingerprints that tell how far texts are from each other by edits: order MinHash.

The k-mers of a text, numbered where they repeat, are hashed onto a ring.  From each
of a fixed number of points the next few k-mers are selected, put back into text
order and hashed together.  Two texts share such a hash when they share the k-mers
and their order, so moved passages count as a difference, unlike with plain MinHash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import shingles
from starmart.llm.rows import whole_text
from starmart.llm.shingles import mixed
from starmart.session import ship_with_tasks

K = 6
#: Hashes in a fingerprint, k-mers that each of them covers, and hex digits it takes.
POINTS, SELECTED, DIGITS = 64, 2, 4
_BASE = 0x9E3779B97F4A7C15
_RING = np.arange(POINTS, dtype=np.uint64) * np.uint64(2**64 // POINTS)
#: The low bits of a sorted number that hold a k-mer's place in the text.
_PLACE_BITS = np.uint64(28)
_PLACES = np.uint64((1 << 28) - 1)


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text; the empty text has one of zeros only."""
    if not text:
        return "0" * (POINTS * DIGITS)
    letters = np.frombuffer(("\x00" * (K - 1) + text).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = len(letters) - K + 1
    kmer = letters[:n].copy()
    for k in range(1, K):
        kmer *= np.uint64(_BASE)
        kmer += letters[k : k + n]
    # sorting (hash, place) in one number brings equal k-mers together in text order
    ordered = mixed(kmer) & ~_PLACES | np.arange(n, dtype=np.uint64)
    ordered.sort()
    name = ordered >> _PLACE_BITS
    row = np.arange(n)
    new = np.append(True, name[1:] != name[:-1])
    occurrence = row - np.maximum.accumulate(np.where(new, row, 0))
    ring = mixed(name + occurrence.astype(np.uint64) * np.uint64(_BASE)) & ~_PLACES | ordered & _PLACES
    ring.sort()
    picked = ring[(np.searchsorted(ring, _RING)[:, None] + np.arange(min(SELECTED, n))) % n]
    picked = np.take_along_axis(picked, np.argsort(picked & _PLACES, axis=1), axis=1) >> _PLACE_BITS
    joint = picked[:, 0]
    for k in range(1, picked.shape[1]):
        joint = mixed(joint * np.uint64(_BASE) + picked[:, k])
    return (mixed(joint) >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column of ``columns`` (text: fingerprint).

    NULL counts as the empty text.  Texts that follow one another and are equal
    are worked out once.
    """
    ship_with_tasks(shingles.__name__)
    ship_with_tasks(__name__)

    def compute(*texts: pd.Series) -> pd.DataFrame:
        out, known = [], {}
        for row in zip(*texts, strict=True):
            known = {text: known[text] if text in known else fingerprint(text) for text in row}
            out.append([known[text] for text in row])
        return pd.DataFrame(out, columns=list(columns.values()))

    compute.__annotations__ = dict.fromkeys(["texts"], pd.Series) | {"return": pd.DataFrame}
    found = F.pandas_udf(compute, ", ".join(f"`{name}` string" for name in columns.values()))
    return df.select("*", found(*map(whole_text, columns)).alias("_found")).select(*df.columns, "_found.*")


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of hashes that two fingerprints have in common, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    part = lambda column, k: F.substring(column, k * DIGITS + 1, F.lit(DIGITS))
    hits = F.filter(F.sequence(F.lit(0), F.lit(POINTS - 1)), lambda k: part(a, k) == part(b, k))
    return F.size(hits) / F.lit(float(POINTS))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, fingerprint), one for each row of ``docs``."""
    return with_fingerprints(docs.select("doc_id", "text"), {"text": "fingerprint"}).drop("text")
