"""Removes passages that an earlier document already has, byte for byte.

Every passage of `length` bytes belongs to an anchor, the run of bytes inside
it with the smallest hash, so equal passages have equal anchors. Neighbouring
passages with the same anchor form a piece. Chunks of documents first find out
which anchors several documents have, then send each distinct piece with such
an anchor once. Where the pieces of an anchor meet, a suffix array over them
shows which passages are equal and what the smallest document with each is.

A phrase that very many documents use would gather all text around it in one
place. Pieces with such an anchor are cut into shorter ones, whose anchors are
most of the passage instead of the phrase alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm.chunks import in_chunks
from idlescope.llm.suffix_arrays import shares_prefix, suffix_array
from idlescope.llm.winnowing import hashes_of_runs

_NO_ID = np.iinfo(np.int64).max
_AT_ONCE = 100_000
_SHARD = 1_000_000
_U = np.uint64
_STEP = 8  # passages at most in a piece around a very common phrase


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass
class Pieces:
    """Pieces of a run of documents: anchor hashes of 48 bits and their places, content hashes, the document, the first passage's place and the number of passages."""

    anchor: np.ndarray
    place: np.ndarray
    content: np.ndarray
    document: np.ndarray
    start: np.ndarray
    passages: np.ndarray

    def __getitem__(self, which: np.ndarray) -> Pieces:
        return Pieces(*(column[which] for column in vars(self).values()))


def _pieces_of(data: np.ndarray, ends: np.ndarray, length: int, run: int) -> Pieces:
    """Pieces of documents that lie one after the other in `data` and end at `ends`."""
    n = len(data) - length + 1
    if n <= 0:
        return Pieces(*(np.zeros(0, t) for t in (_U, np.int64, _U, np.int64, np.int64, np.int64)))
    runs = hashes_of_runs(data, run)
    place = _U((1 << 31) - 1)  # the same at every size, so that equal passages choose alike where hashes tie
    least = runs & ~place | np.arange(len(runs), dtype=_U)
    window, covered = length - run + 1, 1
    while 2 * covered <= window:
        least, covered = np.minimum(least[:-covered], least[covered:]), 2 * covered
    if covered < window:
        least = np.minimum(least[:covered - window], least[window - covered:])
    anchor = (least & place).astype(np.int64)
    sizes = np.diff(ends, prepend=0)
    document = np.repeat(np.arange(len(ends)), sizes)[:n]
    inside = np.arange(length, length + n) <= np.repeat(ends, sizes)[:n]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1]) | (inside[1:] != inside[:-1]))
    start = np.flatnonzero(new)
    passages = np.diff(np.append(start, n))
    start, passages = start[inside[start]], passages[inside[start]]
    last = start + passages - 1
    first_hash, last_hash = np.zeros((2, len(start)), _U)
    for offset in [*range(0, length - run, run), length - run]:  # runs that cover a passage
        for total, at in (first_hash, start), (last_hash, last):
            total += runs[at + offset]
            total *= _U(0x9E3779B97F4A7C15)
            total ^= total >> _U(32)
    # The smallest hashes are small numbers; multiplied, they spread evenly over the buckets.
    return Pieces(runs[anchor[start]] * _U(0x9E3779B97F4A7C15) >> _U(16), anchor[start],
                  _content(first_hash, last_hash, passages), document[start], start, passages)


def _content(first: np.ndarray, last: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Hash of a piece from those of its first and last passage, which cover all of it."""
    return first * _U(0xD6E8FEB86659FD93) ^ (last + passages.astype(_U)) * _U(0x9E3779B97F4A7C15)


def _hashes_at(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes at each place."""
    total = np.zeros(len(places), _U)
    for offset in range(length):
        total = (total + data[places + offset] + _U(1)) * _U(0x9E3779B97F4A7C15)
        total ^= total >> _U(32)
    return total


def _split_common(pieces: Pieces, data: np.ndarray, common: np.ndarray, length: int) -> Pieces:
    """Cuts each piece with one of the `common` anchors where the anchor's place in the passage reaches a multiple of `_STEP`.

    Equal passages have the anchor at the same place, so they stay in pieces of
    the same kind. The new anchor is all that the passages of such a piece must
    have in common, `length - _STEP + 1` bytes.
    """
    split = np.isin(pieces.anchor, common)
    if not split.any():
        return pieces
    whole = pieces[split]
    high = whole.place - whole.start
    low = high - whole.passages + 1
    parts = high // _STEP - low // _STEP + 1
    of, step = np.repeat(np.arange(len(parts)), parts), _ranges(low // _STEP, parts) * _STEP
    high, low = np.minimum(high[of], step + _STEP - 1), np.maximum(low[of], step)
    place, start, passages = whole.place[of] - step, whole.place[of] - high, high - low + 1
    cut = Pieces(_hashes_at(data, place, length - _STEP + 1) >> _U(16), place,
                 _content(_hashes_at(data, start, length), _hashes_at(data, start + passages - 1, length), passages), whole.document[of], start, passages)
    return Pieces(*(np.concatenate(c) for c in zip(vars(pieces[~split]).values(), vars(cut).values(), strict=True)))


def _texts(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, ends and ids of a chunk's documents; a null id counts as larger than any other."""
    texts = [t.as_py().encode() for t in group["text"]]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), group["doc_id"].fill_null(_NO_ID).to_numpy()


def _pieces(data: np.ndarray, ends: np.ndarray, length: int, run: int) -> Pieces:
    """Pieces of a chunk, found for a few documents at a time."""
    parts, first = [], 0
    while first < len(ends):
        begin = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + _AT_ONCE, side="right")))
        part = _pieces_of(data[begin:ends[last - 1]], ends[first:last] - begin, length, run)
        part.document += first
        part.start += begin
        part.place += begin
        parts.append(part)
        first = last
    return Pieces(*(np.concatenate(c) for c in zip(*(vars(p).values() for p in parts), strict=True)))


def _least_by_group(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key is found first, its smallest and its largest value, and how often it occurs."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else np.zeros(0, np.int64)
    if not len(keys):
        return starts, values, values, starts
    return order[starts], np.minimum.reduceat(values[order], starts), np.maximum.reduceat(values[order], starts), np.diff(np.append(starts, len(keys)))


def _least_of_each(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every place, the smallest value that its key has anywhere."""
    order = np.argsort(keys)
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    least = np.empty_like(values)
    if len(keys):
        least[order] = np.minimum.reduceat(values[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return least


def _packed(rows: dict[str, list], chunk: int) -> pa.Table:
    return pa.table({"chunk": pa.array([chunk] * len(rows["bucket"]), pa.int32()), "bucket": pa.array(rows.pop("bucket"), pa.int32())} | {k: pa.array(v, pa.binary()) for k, v in rows.items()})


def _six_bytes(anchors: np.ndarray) -> bytes:
    return anchors.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six_bytes(packed: bytes) -> np.ndarray:
    anchors = np.zeros((len(packed) // 6, 8), np.uint8)
    anchors[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return anchors.view("<u8").ravel()


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _distinct(contents: np.ndarray, data: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct piece is found first, and the number of each piece's equal among them.

    Pieces count as equal only if their bytes are; one whose hash alone equals another's stays apart.
    """
    _, at, number = np.unique(contents, return_index=True, return_inverse=True)
    again = np.flatnonzero(at[number] != np.arange(len(number)))
    model = at[number[again]]
    differs = sizes[again] != sizes[model]
    filled = np.cumsum(sizes[again]) // _SHARD
    for part in np.split(np.arange(len(again)), np.flatnonzero(np.diff(filled)) + 1):
        part = part[~differs[part]]
        if len(part):
            n = sizes[again[part]]
            unequal = data[_ranges(places[again[part]], n)] != data[_ranges(places[model[part]], n)]
            differs[part] = np.logical_or.reduceat(unequal, np.cumsum(n) - n)
    apart = again[differs]
    number[apart] = len(at) + np.arange(len(apart))
    return np.append(at, apart), number


def smallest_owners(data: np.ndarray, passages: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For every passage of every piece, the smallest owner of an equal passage. `data` holds the pieces one after the other."""
    sizes = passages + length - 1
    starts = np.cumsum(sizes) - sizes
    text = np.append(data.astype(np.uint16) + 1, 0).astype(np.uint16)
    places = _ranges(starts, passages)
    owner = np.full(len(text), -1, np.int64)
    owner[places] = np.repeat(owners, passages)
    order = suffix_array(text, 257, length)
    order = order[owner[order] >= 0]
    first = np.flatnonzero(~shares_prefix(text, order, length)[order])
    owner[order] = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(order))))
    return owner[places]


def remove_repeats(documents: DataFrame, length: int = 50, run: int = 20, bytes_per_chunk: int = 3_000_000,
                   whole_characters: bool = False, pieces_per_anchor: int = 50_000) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and `kept`, the bytes left.

    A byte goes if it lies in a passage of `length` bytes that also starts in
    a document with a smaller doc_id (a whole number, 0 or more). Passages never
    cross documents and are judged on the texts as given. With
    `whole_characters`, the rest of a character cut in two goes too, so that
    `kept` is valid UTF-8. Anchors with more than about `pieces_per_anchor`
    pieces are split; this changes no result, only how the work is spread.

    A null text counts as empty. A null doc_id counts as larger than all
    others. Rows that repeat a doc_id remove nothing from each other. Other
    columns are ignored, and an empty table gives no rows.
    """
    # As many buckets as chunks, so that a bucket's arrays stay as small at every size of the input.
    if length < run + _STEP:
        raise ValueError(f"length must be at least {_STEP} more than run")
    small = np.uint8 if length - run < 255 else np.uint16  # holds the number of passages in a piece
    dealt, buckets, _ = in_chunks(documents.withColumn("doc_id", F.col("doc_id").cast("long")), bytes_per_chunk)

    def bucket_of(anchor: np.ndarray) -> np.ndarray:
        return ((anchor >> _U(16)) * _U(buckets) >> _U(32)).astype(np.int64)

    def shard_of(anchor: np.ndarray) -> np.ndarray:
        """Place of an anchor within its bucket; the upper 8 bits are its shard."""
        return ((anchor >> _U(16)) * _U(buckets)).astype(np.uint32)

    def offer(group: pa.Table) -> pa.Table:
        data, ends, ids = _texts(group)
        pieces = _pieces(data, ends, length, run)
        at, low, high, number = _least_by_group(pieces.anchor, ids[pieces.document])
        anchors = pieces.anchor[at]
        # The lowest bit says whether several documents have the anchor, the others the length of the number of its pieces.
        several = (np.frexp(number)[1] << 1 | (low != high)).astype(np.uint8)
        rows: dict[str, list] = {"bucket": [], "anchors": [], "several": []}
        bounds = np.searchsorted(bucket_of(anchors), np.arange(buckets + 1))
        for bucket, (i, j) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if i < j:
                rows["bucket"].append(bucket)
                rows["anchors"].append(_six_bytes(anchors[i:j]))
                rows["several"].append(several[i:j].tobytes())
        return _packed(rows, group["chunk"][0].as_py())

    def match(group: pa.Table) -> pa.Table:
        offers = group["anchors"].to_pylist()
        anchors, several = _from_six_bytes(b"".join(offers)), _joined(group, "several", np.uint8)
        order = np.argsort(anchors, kind="stable")
        starts = np.flatnonzero(np.append(True, anchors[order][1:] != anchors[order][:-1]))
        known, chunks = anchors[order][starts], np.diff(np.append(starts, len(order)))
        repeats = (chunks > 1) | (np.maximum.reduceat(several[order] & 1, starts) > 0)
        often = np.add.reduceat(np.ldexp(0.75, several[order] >> 1), starts) > pieces_per_anchor
        shared, common = known[repeats], known[repeats & often]
        mine = [_from_six_bytes(packed) for packed in offers]
        return pa.table({"chunk": group["chunk"]} | {
            name: pa.array([_six_bytes(a[np.isin(a, wanted, assume_unique=True)]) for a in mine], pa.binary()) for name, wanted in (("anchors", shared), ("common", common))})

    def send(texts: pa.Table, matches: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"bucket": [], "contents": [], "passages": [], "owners": [], "shards": [], "data": [], "common": []}
        if not len(texts) or not len(matches):
            return _packed(rows, 0)
        data, ends, ids = _texts(texts)
        pieces = _pieces(data, ends, length, run)
        pieces = pieces[np.isin(pieces.anchor, _from_six_bytes(b"".join(matches["anchors"].to_pylist())))]
        common = b"".join(matches["common"].to_pylist())
        pieces = _split_common(pieces, data, _from_six_bytes(common), length)
        at, owners, _, _ = _least_by_group(pieces.content, ids[pieces.document])
        pieces = pieces[at]
        order = np.argsort(bucket := bucket_of(pieces.anchor), kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for number, (i, j) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if i < j:
                part, own = pieces[order[i:j]], owners[order[i:j]]
                for name, value in (("bucket", number), ("contents", part.content.tobytes()), ("passages", part.passages.astype(small).tobytes()),
                                    ("owners", own.tobytes()), ("shards", shard_of(part.anchor).tobytes()), ("data", data[_ranges(part.start, part.passages + length - 1)].tobytes()),
                                    ("common", b"" if rows["common"] else common)):  # goes back to the chunk with its first answer
                    rows[name].append(value)
        return _packed(rows, texts["chunk"][0].as_py())

    def compare(group: pa.Table) -> pa.Table:
        contents, passages, owners, shards = (_joined(group, *c) for c in (("contents", _U), ("passages", small), ("owners", np.int64), ("shards", np.uint32)))
        sizes = passages.astype(np.int64) + length - 1
        data, places = _joined(group, "data", np.uint8), np.cumsum(sizes) - sizes
        at, number = _distinct(contents, data, places, sizes)
        senders = owners
        owners, n = np.full(len(at), _NO_ID), passages[at].astype(np.int64)
        np.minimum.at(owners, number, senders)
        starts = np.cumsum(n) - n
        smallest = np.repeat(owners, n)  # stays where no other piece has the anchor
        order = np.argsort(shards[at], kind="stable")
        alike = np.append(False, np.diff(shards[at][order]) == 0)
        several = order[alike | np.append(alike[1:], False)]
        shards = (shards >> np.uint32(24))[at]
        # One suffix array for as many shards as make up about _SHARD bytes.
        filled = np.cumsum(np.bincount(shards[several], sizes[at][several], 256)) // _SHARD
        for part in np.split(several, np.flatnonzero(np.diff(filled[shards[several]])) + 1):
            if not len(part):
                continue
            text = data[_ranges(places[at][part], sizes[at][part])]
            smallest[_ranges(starts[part], n[part])] = smallest_owners(text, n[part], owners[part], length)
        # Runs of passages of one piece with the same smallest owner.
        first = np.zeros(len(smallest), bool)
        first[starts] = True
        run_at = np.flatnonzero(first | np.append(True, smallest[1:] != smallest[:-1]))
        run_piece = np.searchsorted(starts, run_at, side="right") - 1
        run_offset, run_length = run_at - starts[run_piece], np.diff(np.append(run_at, len(smallest)))
        run_bounds = np.searchsorted(run_piece, np.arange(len(at) + 1))
        answers: dict[str, list] = {"contents": [], "offsets": [], "passages": [], "owners": []}
        ends = np.cumsum([len(asked) // 8 for asked in group["contents"].to_pylist()])
        for asked in np.split(np.arange(len(contents)), ends[:-1]):
            piece = number[asked]
            found = run_bounds[piece + 1] - run_bounds[piece]
            runs = _ranges(run_bounds[piece], found)
            news = smallest[run_at[runs]] < np.repeat(senders[asked], found)  # the chunk knows its own smallest owner
            runs = runs[news]
            for name, value in (("contents", np.repeat(contents[asked], found)[news]), ("offsets", run_offset[runs].astype(small)),
                                ("passages", run_length[runs].astype(small)), ("owners", smallest[run_at[runs]])):
                answers[name].append(value.tobytes())
        return pa.table({"chunk": group["chunk"], "common": group["common"]} | {k: pa.array(v, pa.binary()) for k, v in answers.items()})

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        data, ends, ids = _texts(texts)
        edges = np.zeros(len(data) + 1, np.int64)
        if len(answers):
            common = _from_six_bytes(b"".join(answers["common"].to_pylist()))
            pieces = _split_common(_pieces(data, ends, length, run), data, common, length)
            contents, offsets, passages, owners = (_joined(answers, *c) for c in (("contents", _U), ("offsets", small), ("passages", small), ("owners", np.int64)))
            # All of a piece goes where an earlier document of the chunk has it. The answers say what goes from the first with it.
            least = _least_of_each(pieces.content, ids[pieces.document])
            later = ids[pieces.document] > least
            order = np.argsort(contents, kind="stable")
            first = np.flatnonzero(~later)
            low, high = (np.searchsorted(contents[order], pieces.content[first], side=side) for side in ("left", "right"))
            runs, piece = order[_ranges(low, high - low)], np.repeat(first, high - low)
            begin = np.append(pieces.start[later], pieces.start[piece] + offsets[runs])
            end = begin + np.append(pieces.passages[later], passages[runs]) + length - 1
            edges += np.bincount(begin, minlength=len(edges)) - np.bincount(end, minlength=len(edges))
        gone = np.cumsum(edges)[:-1] > 0
        if whole_characters and gone.any():
            first = np.flatnonzero(data & 0xC0 != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data))))
        rows = []
        for begin, end in zip(np.append(0, ends[:-1]).tolist() if len(ends) else [], ends.tolist(), strict=True):
            out = gone[begin:end]
            spans = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(out[:1].sum())
            rows.append((end - begin, int(out.sum()), spans, data[begin:end][~out].tobytes() if spans else data[begin:end].tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.table([texts["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    matches = (dealt.groupBy("chunk").applyInArrow(offer, "chunk int, bucket int, anchors binary, several binary")
               .groupBy("bucket").applyInArrow(match, "chunk int, anchors binary, common binary"))
    sent = dealt.groupBy("chunk").cogroup(matches.groupBy("chunk")).applyInArrow(
        send, "chunk int, bucket int, contents binary, passages binary, owners binary, shards binary, data binary, common binary")
    answers = sent.groupBy("bucket").applyInArrow(compare, "chunk int, common binary, contents binary, offsets binary, passages binary, owners binary")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
