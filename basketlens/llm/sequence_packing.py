"""Best-fit packing of texts into training sequences of several permitted lengths.

Texts longer than the longest sequence are cut into pieces at word ends; a
shorter text stays whole. Pieces go, longest first, into the open sequence that
they fill best. Where none has room, a new one opens in the permitted length
that costs least per word it can expect to hold. At the end every sequence
shrinks to the smallest permitted length that holds its contents.

Texts are dealt by hash into groups of about ``GROUP_CHARS`` characters, and
one task packs a few groups: memory stays bounded, and a group is large
against a sequence, so little room is lost. A task reads all its texts before
it hands back sequences. Length is counted in words. A document that comes more
than once, say for several epochs, never meets itself in a sequence.

Defined results: texts without words take no room and are packed as well; a
null text counts as empty; repeated rows are packed once each; an empty table
gives no sequences; other columns are ignored.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.tables import read_table

# Task code travels with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTHS = (512, 1024, 2048, 4096)
GROUP_CHARS = 4_000_000
#: Fixed cost of a sequence, in words, and the length at which attention costs as much as the rest.
SEQUENCE_COST = 64
ATTENTION_LENGTH = 16_384
#: Sequences with enough room that are tried for a text that some of them hold already; after that a new one opens.
TRIED = 50
#: Sequences handed back at once.
ROWS_AT_ONCE = 200

PACKED = "sequence string, length int, n_words int, pieces array<struct<doc_id:long,part:int,n_words:int>>, texts array<string>"


def cut_text(text: str, longest: int) -> list[tuple[int, str]]:
    """Pieces of at most ``longest`` words, which joined give the text again, with their word counts."""
    total = len(text.split())
    if total <= longest:
        return [(total, text)]
    starts = [m.start() for i, m in enumerate(re.finditer(r"\S+", text)) if i % longest == 0]
    starts[0] = 0
    pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
    return [(len(p.split()), p) for p in pieces]


def cost(length: int) -> float:
    """Cost of training on one sequence of this length."""
    return SEQUENCE_COST + length * (1 + length / ATTENTION_LENGTH)


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, names: Sequence | None = None) -> list[tuple[int, list[int]]]:
    """Sequences as (length, indexes into ``sizes``). Pieces of equal ``names`` go to different sequences."""
    lengths = sorted(lengths)
    left = sum(sizes)
    room: list[tuple[int, int]] = []  # free words and number of each open sequence, sorted
    packed: list[list[int]] = []
    used: list[int] = []
    held: list[set] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        last = min(len(room), at + TRIED)
        while names and at < last and names[i] in held[room[at][1]]:
            at += 1
        if at < last:
            free, number = room.pop(at)
        else:
            fitting = [n for n in lengths if n >= size]
            free = min(fitting, key=lambda n: cost(n) / max(1, min(n, left)))
            number = len(packed)
            packed.append([])
            used.append(0)
            held.append(set())
        packed[number].append(i)
        used[number] += size
        if names:
            held[number].add(names[i])
        left -= size
        insort(room, (free - size, number))
    return [(lengths[bisect_left(lengths, n)], members) for n, members in zip(used, packed)]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences with their permitted ``length``, the ``pieces`` in order and their ``texts``."""
    characters = docs.agg(F.sum(F.length(text))).first()[0] or 0
    groups = characters // GROUP_CHARS + 1
    longest = max(lengths)

    def pack_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in zip(batch["group"], batch["doc_id"], batch["text"])]
        if not rows:
            return
        name = min(group for group, _, _ in rows)
        rows.sort(key=lambda row: (not pd.isna(row[1]), row[1] if not pd.isna(row[1]) else 0, row[2] or ""))
        pieces = [(doc_id, part, size, piece) for _, doc_id, t in rows for part, (size, piece) in enumerate(cut_text(t or "", longest))]
        names = [(doc_id, part) if not pd.isna(doc_id) else i for i, (doc_id, part, _, _) in enumerate(pieces)]
        packed = pack([size for _, _, size, _ in pieces], lengths, names)
        for first in range(0, len(packed), ROWS_AT_ONCE):
            found = []
            for number, (length, members) in enumerate(packed[first : first + ROWS_AT_ONCE], first):
                inside = [pieces[i] for i in members]
                spans = [{"doc_id": None if pd.isna(d) else int(d), "part": part, "n_words": size} for d, part, size, _ in inside]
                found.append((f"{name}-{number}", length, sum(x[2] for x in inside), spans, [x[3] for x in inside]))
            yield pd.DataFrame(found, columns=["sequence", "length", "n_words", "pieces", "texts"])

    group = F.pmod(F.xxhash64(key, text), F.lit(groups)).alias("group")
    texts = docs.select(group, F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return texts.repartition(groups, "group").mapInPandas(pack_group, PACKED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
