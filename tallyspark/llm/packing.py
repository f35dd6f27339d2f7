"""Packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized where they are read.  Only a document longer than a
sequence is cut.  The pieces are dealt to groups by a hash; each group packs its
pieces best-fit and then improves the result by local search.  Pieces left in
sequences that are not full are dealt anew to fewer groups, until one group
holds them or no sequence is saved any more.  A task holds the lengths of one
group, never texts, and the number of groups follows the number of pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stages import stored
from tallyspark.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Pieces that one group packs.
GROUP_PIECES = 2048

# Sequences filled less than this are taken apart for the next round.
FULL_SHARE = 0.998

# A bin gives items away only if it is filled less than this.
GIVING_SHARE = 0.98

# Texts tokenized together.
TEXTS_PER_CALL = 512

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    documents: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Cut the ids of each document (``doc_id``, ``text``) into pieces.

    Each document ends with the separator id, so an empty or null text is one
    piece of one token.  ``tokenizer_path`` defaults to the word tokenizer in
    the folder that ``TOKENIZER_DIR`` names on the executors.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        tokenizer = word_tokenizer(path)
        end = SEPARATOR_ID.to_bytes(4, "little")
        width = 4 * sequence_tokens
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(at, TEXTS_PER_CALL)
                rows = []
                texts = part.column(1).to_pylist()
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(texts), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), width)):
                        own = ids[start : start + width]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` in bins of ``capacity``: best fit, then local search."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(rooms, (lengths[item], -1))
        if at == len(rooms):
            bins.append([item])
            insort(rooms, (capacity - lengths[item], len(bins) - 1))
        else:
            room, target = rooms.pop(at)
            bins[target].append(item)
            insort(rooms, (room - lengths[item], target))
    return _improve(bins, lengths, capacity)


def _best_exchange(
    giver: list[int], taker: list[int], room: int, lengths: list[int]
) -> tuple[int, list[int], list[int]]:
    """The exchange that fills ``taker`` most: (gain, items to it, items back).

    One item may move, or one or two items change places with one.
    """
    best: tuple[int, list[int], list[int]] = (0, [], [])
    offers = [(lengths[i], [i]) for i in giver]
    pairs = [(lengths[i] + lengths[j], [i, j]) for n, i in enumerate(giver) for j in giver[:n]]
    offers = sorted(offers + pairs, key=lambda offer: offer[0])
    sizes = [size for size, _ in offers]
    for back in [None, *taker]:
        freed = 0 if back is None else lengths[back]
        at = bisect_left(sizes, room + freed + 1) - 1
        if at >= 0 and sizes[at] - freed > best[0]:
            best = (sizes[at] - freed, offers[at][1], [] if back is None else [back])
    return best


def _improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchange items between bins with room while that raises the squared fill.

    Items go from the emptier bin to the fuller one, so the sum of the squared
    fills grows with each exchange and the search ends; emptied bins go.
    """
    fills = [sum(lengths[i] for i in own) for own in bins]
    moved = True
    while moved:
        moved = False
        loose = sorted((n for n in range(len(bins)) if 0 < fills[n] < capacity), key=fills.__getitem__)
        for n, giver in enumerate(loose):
            if fills[giver] >= GIVING_SHARE * capacity:
                break
            for taker in reversed(loose[n + 1 :]):
                if not 0 < fills[giver] <= fills[taker] < capacity:
                    continue
                gain, to, back = _best_exchange(
                    bins[giver], bins[taker], capacity - fills[taker], lengths
                )
                if gain:
                    bins[giver] = [i for i in bins[giver] if i not in to] + back
                    bins[taker] = [i for i in bins[taker] if i not in back] + to
                    fills[giver] -= gain
                    fills[taker] += gain
                    moved = True
    return [own for own in bins if own]


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Returns every row of ``pieces`` (as :func:`token_pieces` gives them) once.
    The pieces of a sequence lie without gaps from offset 0.
    """

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset, fill = [0] * len(rows), [0] * len(rows), [0] * len(rows)
        for number, own in enumerate(pack_lengths(lengths, sequence_tokens)):
            at = 0
            for item in own:
                sequence[item], offset[item] = (key[0] << 24) + number, at
                at += lengths[item]
            for item in own:
                fill[item] = at
        return rows.drop(columns="packing_group").assign(sequence_id=sequence, offset=offset, fill=fill)

    schema = f"{PIECES}, sequence_id long, offset long, fill long"
    full = int(sequence_tokens * FULL_SHARE)
    rest, done, used, first_group = pieces, [], None, 0
    while True:
        count = rest.count()
        groups = max(1, -(-count // GROUP_PIECES))
        dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(first_group)), F.lit(groups)) + first_group
        packed = stored(
            rest.withColumn("packing_group", dealt).groupBy("packing_group").applyInPandas(pack, schema)
        )
        loose = packed.where(F.col("fill") < full)
        now = loose.agg(F.count_distinct("sequence_id")).first()[0]
        if groups == 1 or not now or (used is not None and now > 0.9 * used):
            done.append(packed)
            break
        done.append(packed.where(F.col("fill") >= full))
        rest, used, first_group = loose.drop("sequence_id", "offset", "fill"), now, first_group + groups
    return reduce(DataFrame.unionByName, done).drop("fill")


def pack_documents(
    documents: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into training sequences.

    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Null and empty texts are packed as their separator alone; repeated rows are
    packed as often as they come; other columns are ignored; no documents give
    no rows.
    """
    return pack_pieces(stored(token_pieces(documents, sequence_tokens, tokenizer_path)), sequence_tokens)
