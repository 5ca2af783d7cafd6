"""SentencePiece encoding and decoding of whole columns of text with array operations.

Words of equal length advance together through a Viterbi search: for each end position,
hashes of the substrings that end there probe the sorted hashes of the model's pieces, and
the best arc of every word is kept as a backpointer.

The models are byte-pair ones, whose result is the outcome of ranked merges and not the
segmentation of the highest total score.  An arc is therefore allowed only if the merges
would leave its piece and the piece before it apart.  Merges never reach over a boundary
that remains, so this test of neighbours is exact, and one arc is left at each position.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.chunks import encode_block, word_starts
from tessera.llm.words import Scanner, blocks, mix, text_bytes

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
CHAR_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Slots that remember whether two pieces may stand side by side.
PAIR_SLOTS = 1 << 21
#: Ids decoded together, at most (or those of one text); each takes about 100 bytes.
DECODED = 200_000
#: Piece hashes without this many low bits index a table that rules most substrings out.
FILTER = np.uint64(43)


def merges(text: str, rank: dict[str, int]) -> Iterator[tuple[int, int, int, int]]:
    """Ranked merges of one string: (rank, start, middle, end) of each, in order."""
    cut = list(range(len(text) + 1))
    while True:
        found = [(rank[text[a:c]], a, b, c) for a, b, c in zip(cut, cut[1:], cut[2:]) if text[a:c] in rank]
        if not found:
            return
        best = min(found)
        cut.remove(best[2])
        yield best


class PieceModel:
    """The pieces of a byte-pair SentencePiece model as arrays."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = self.unknown = len(model)
        names = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.byte_id = np.zeros(256, np.int64) + model.unk_id()
        for i in range(n):
            if model.is_byte(i):
                self.byte_id[int(names[i][3:5], 16)] = i
        content = [b""] * n
        for i in plain:
            content[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_id):
            if model.is_byte(int(i)):
                content[i] = bytes([b])
        content[model.unk_id()] = " ⁇ ".encode()
        self.size = np.array([len(c) for c in content])
        self.body, self.at = np.frombuffer(b"".join(content), np.uint8), np.cumsum(self.size) - self.size
        self.breaks_lines = not any("\n" in names[i] for i in plain)

        rank = {names[i]: -model.get_score(i) for i in plain if len(names[i]) > 1}
        if any(r != int(r) for r in rank.values()):
            raise ValueError(f"{path} is no byte-pair model: its scores are no ranks")
        order = {r: k for k, r in enumerate(sorted(set(rank.values())))}
        rank = {p: order[r] for p, r in rank.items()}
        id_of = {names[i]: i for i in plain}
        self.longest = max(map(len, id_of))
        # Pieces that hold the last (0) or the first (1) character while a piece is built:
        # id, the highest rank needed to build it, and to merge it further.
        spine = [[[] for _ in range(n + 1)] for _ in range(2)]
        usable, joint = [], []
        for name, i in id_of.items():
            steps, edge = list(merges(name, rank)), [(len(name) - 1, len(name)), (0, 1)]
            if len(name) > 1 and (not steps or steps[-1][1] != 0 or steps[-1][3] != len(name)):
                continue
            usable.append(i)
            for side in (0, 1):
                held, top, since = edge[side], -1, -1
                for r, a, _, c in steps:
                    top = max(top, r)
                    if a <= held[0] and held[1] <= c:
                        spine[side][i].append((id_of.get(name[held[0]:held[1]], n), since, top))
                        held, since = (a, c), top
                spine[side][i].append((i, since, NEVER))
            joint += [(id_of.get(name[:k], n) * (n + 1) + id_of.get(name[k:], n), rank[name]) for k in range(1, len(name))
                      if name[:k] in id_of and name[k:] in id_of]
        self.depth = [np.array([len(x) for x in s]) for s in spine]
        self.spine = []
        for s in spine:
            table = np.full((max(map(len, s)), n + 1, 3), -1, np.int64)
            for i, steps in enumerate(s):
                for d, step in enumerate(steps):
                    table[d, i] = step
            self.spine.append(table)
        joint.sort()
        self.joint, self.joint_rank = (np.array(x, np.int64) for x in zip(*joint))
        codes = [np.array([ord(c) for c in names[i]], np.uint64) for i in usable]
        power = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, CHAR_BASE)])
        key = np.array([np.sum(mix(c) * power[:len(c)]) for c in codes], np.uint64)
        self.maybe = np.zeros(1 << 64 - int(FILTER), bool)
        self.maybe[key >> FILTER] = True
        by_key = np.argsort(key)
        self.key, self.key_id = key[by_key], np.array(usable)[by_key]
        self.pair, self.pair_apart = np.full(PAIR_SLOTS, -1, np.int64), np.zeros(PAIR_SLOTS, bool)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging ``left + right`` from characters ends in these two pieces."""
        pair = left * (self.unknown + 1) + right
        slot = (mix(pair.astype(np.uint64)) % np.uint64(PAIR_SLOTS)).astype(np.int64)
        new = self.pair[slot] != pair
        result = self.pair_apart[slot]
        if new.any():
            fresh, back = np.unique(pair[new], return_inverse=True)
            apart = self._stay_apart(fresh // (self.unknown + 1), fresh % (self.unknown + 1))
            result[new] = apart[back]
            # One write per slot, so that a slot's pair and answer belong together.
            places, first = np.unique(slot[new], return_index=True)
            self.pair[places], self.pair_apart[places] = pair[new][first], result[new][first]
        return result

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        apart = np.ones(len(left), bool)
        deep = [self.depth[0][left], self.depth[1][right]]
        for i in range(deep[0].max()):
            for j in range(deep[1].max()):
                at = np.flatnonzero(apart & (deep[0] > i) & (deep[1] > j))
                x, y = self.spine[0][i][left[at]], self.spine[1][j][right[at]]
                joint = x[:, 0] * (self.unknown + 1) + y[:, 0]
                place = np.minimum(np.searchsorted(self.joint, joint), len(self.joint) - 1)
                when = np.maximum(np.maximum(self.joint_rank[place], x[:, 1]), y[:, 1])
                apart[at[(self.joint[place] == joint) & (when < x[:, 2]) & (when <= y[:, 2])]] = False
        return apart

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each string, whose spaces are its word marks."""
        texts = [p.decode().replace(" ", SPACE) for p in pieces]
        length, result = np.fromiter(map(len, texts), np.int64, len(texts)), [None] * len(texts)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            for part in np.array_split(rows, 1 + len(rows) * int(length[rows[0]]) // 2_000_000):
                for i, ids in zip(part.tolist(), self._encode_equal([texts[i] for i in part])):
                    result[i] = ids
        return result

    def _encode_equal(self, texts: list[str]) -> list[list[int]]:
        n, length = len(texts), len(texts[0])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(n, length).T
        power, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(length, np.uint64(b))]) for b in (int(CHAR_BASE), pow(int(CHAR_BASE), -1, 1 << 64)))
        total = np.zeros((length + 1, n), np.uint64)
        np.cumsum(mix(codes.astype(np.uint64)) * power[:length, None], axis=0, out=total[1:])
        last, back = np.full((length + 1, n), self.unknown), np.ones((length + 1, n), np.int64)
        for end in range(1, length + 1):
            for size in range(1, min(end, self.longest) + 1):
                hashes = (total[end] - total[end - size]) * inverse[end - size]
                at = np.flatnonzero(self.maybe[hashes >> FILTER])
                place = np.minimum(np.searchsorted(self.key, hashes[at]), len(self.key) - 1)
                found = self.key[place] == hashes[at]
                at, piece = at[found], self.key_id[place[found]]
                if size < end and len(at):
                    apart = self.stay_apart(last[end - size][at], piece)
                    at, piece = at[apart], piece[apart]
                last[end][at], back[end][at] = piece, size
        out: list[list[int]] = [[] for _ in texts]
        place = np.full(n, length)
        steps = []
        while (place > 0).any():
            rows = np.flatnonzero(place)
            steps.append((rows, last[place[rows], rows], place[rows]))
            place[rows] -= back[place[rows], rows]
        for rows, ids, ends in reversed(steps):
            for row, i, end in zip(rows.tolist(), ids.tolist(), ends.tolist()):
                if i == self.unknown:
                    out[row].extend(self.byte_id[list(texts[row][end - 1].encode())].tolist())
                else:
                    out[row].append(i)
        return out

    def decode(self, ids: np.ndarray, before: np.ndarray) -> list[str]:
        """Texts of runs of ids; run ``i`` is ``ids[before[i]:before[i + 1]]``."""
        size = self.size[ids]
        cut = np.r_[0, np.cumsum(size)]
        body = self.body[np.repeat(self.at[ids] - cut[:-1], size) + np.arange(cut[-1])].tobytes()
        place = cut[before].tolist()
        return [body[a:b].decode("utf-8", "replace")[1:] for a, b in zip(place, place[1:])]


def loaded(path: str) -> PieceModel:
    """The model, built once per worker process."""
    held = sys.__dict__.setdefault("_tessera_piece_models", {})
    if path not in held:
        held[path] = PieceModel(path)
    return held[path]


def piece_starts(data: np.ndarray, offset: np.ndarray, lines: bool) -> np.ndarray:
    start = word_starts(data, offset)
    if lines:
        start |= data == 10
        start[1:] |= data[:-1] == 10
    return start


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int): the ids that the byte-pair model gives
    to ``text``.  Null and empty texts have no ids."""

    def encode(batches):
        scanner, model = Scanner(), loaded(model_file)
        for block in blocks(batches, size=1 << 20):
            texts = block.column("text").fill_null("")
            marked = pa.compute.if_else(pa.compute.equal(texts, ""), "", pa.compute.binary_join_element_wise(" ", texts, ""))
            data, offset = text_bytes(marked)
            first = offset[:-1][offset[:-1] < len(data)]
            ids, before = encode_block(scanner, data, offset[:-1], piece_starts(data, first, model.breaks_lines) if len(data) else data, model_file, model.encode)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[before, len(ids)].astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*block.columns, lists], [*block.schema.names, "piece_ids"])

    kept = docs.drop("piece_ids")
    return kept.withColumn("text", F.col("text").cast("string")).mapInArrow(encode, with_column(kept, "piece_ids", "array<int>"))


def decode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``decoded``: the text that ``piece_ids`` stand for.  Null and empty
    lists give an empty text."""

    def decode(batches):
        model = loaded(model_file)
        for batch in batches:
            lists = batch.column("piece_ids").fill_null([])
            before = np.r_[0, np.cumsum(pa.compute.list_value_length(lists).to_numpy())]
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(before, before[at] + DECODED, "right")) - 1)
                ids = lists.slice(at, to - at).flatten().to_numpy().astype(np.int64)
                texts = pa.array(model.decode(ids, before[at:to + 1] - before[at]), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns, texts], [*batch.schema.names, "decoded"])
                at = to

    kept = docs.drop("decoded")
    return kept.mapInArrow(decode, with_column(kept, "decoded", "string"))


def with_column(df: DataFrame, name: str, kind: str):
    """The schema of ``df`` with a string ``text`` and one more column."""
    return df.limit(0).withColumns({c: F.col(c).cast("string") for c in df.columns if c == "text"} | {name: F.lit(None).cast(kind)}).schema
