"""Token ids of documents in seekable compressed files.

A file is a series of independent zstandard frames, followed by a seek table in a frame
that ordinary decoders skip.  The table gives each frame's sizes and the checksum of its
content, as in zstandard's seekable format.  All but the last data frame hold token ids of
whole documents, as little-endian unsigned 32-bit integers; the last one lists each
document's id (signed 64-bit) and number of tokens (unsigned 64-bit).  A reader fetches the
end of a file and then only the frames of the documents that it is asked for.

Documents are written in rising order of ``doc_id``, one file for each range of ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.chunks import encode_block, word_starts
from tessera.llm.words import Scanner, blocks, text_bytes
from tessera.sources.steps import stored

SKIPPED_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
#: Token ids after which a frame is closed.
FRAME_TOKENS = 1 << 16
#: ``doc_id`` of a row that has none.
NO_ID = np.iinfo(np.int64).min


class TokenFileWriter:
    """Writes documents to one file; ``close`` adds the index and the seek table."""

    def __init__(self, sink, level: int = 3):
        self.sink, self.packer = sink, zstandard.ZstdCompressor(level=level)
        self.frames, self.index, self.open, self.held = [], [], [], 0

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> None:
        self.index.append(np.stack([doc_ids, counts], 1).astype("<i8"))
        cut = np.r_[0, np.cumsum(counts)]
        at = 0
        while at < len(counts):
            to = max(at + 1, int(np.searchsorted(cut, cut[at] + FRAME_TOKENS - self.held)))
            to = min(to, len(counts))
            self.open.append(tokens[cut[at]:cut[to]])
            self.held += int(cut[to] - cut[at])
            if self.held >= FRAME_TOKENS:
                self._frame(np.concatenate(self.open).astype("<u4").tobytes())
                self.open, self.held = [], 0
            at = to

    def _frame(self, content: bytes) -> None:
        packed = self.packer.compress(content)
        self.sink.write(packed)
        self.frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.held:
            self._frame(np.concatenate(self.open).astype("<u4").tobytes())
        self._frame(np.concatenate(self.index).tobytes() if self.index else b"")
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, SEEK_TABLE)
        self.sink.write(struct.pack("<II", SKIPPED_FRAME, len(table)) + table)


class TokenFileReader:
    """Reads documents from one open file; ``fetched`` counts the data frames read."""

    def __init__(self, source):
        self.source, self.fetched = source, 0
        size = source.size()
        n, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEK_TABLE or flags != 0x80:
            raise ValueError("not a seekable token file")
        self.frames = np.frombuffer(source.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.start = np.r_[0, np.cumsum(self.frames[:, 0])]
        index = np.frombuffer(self._frame(n - 1), "<i8").reshape(-1, 2)
        self.doc_ids, self.counts = index[:, 0], index[:, 1]
        self.before = np.r_[0, np.cumsum(self.counts)]
        self.frame_before = np.r_[0, np.cumsum(self.frames[:-1, 1] // 4)]

    def _frame(self, i: int) -> bytes:
        self.fetched += 1
        packed = self.source.read_at(int(self.frames[i, 0]), int(self.start[i]))
        content = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.frames[i, 1])) if self.frames[i, 1] else b""
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.frames[i, 2]:
            raise ValueError(f"frame {i} is damaged")
        return content

    def documents(self, wanted: Collection[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """``doc_id`` and token ids of the wanted documents, or of all, in file order."""
        chosen = np.arange(len(self.doc_ids)) if wanted is None else np.flatnonzero(np.isin(self.doc_ids, list(wanted)))
        frame, tokens = -1, np.zeros(0, "<u4")
        for i in chosen:
            if not self.counts[i]:
                yield int(self.doc_ids[i]), tokens[:0]
                continue
            at = int(np.searchsorted(self.frame_before, self.before[i], "right")) - 1
            if at != frame:
                frame, tokens = at, np.frombuffer(self._frame(at), "<u4")
            start = self.before[i] - self.frame_before[at]
            yield int(self.doc_ids[i]), tokens[start:start + self.counts[i]]


def opened(path: str):
    """File system and path of a folder or file that all executors share."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: itself
    where it is printable, or else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


def token_starts(data: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Where byte-level BPE texts may be cut: before words, and between an ASCII letter
    and a punctuation mark other than an apostrophe, which begins contractions."""
    start = word_starts(data, offset)
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123)]] = True
    mark = np.zeros(256, bool)
    mark[[b for b in range(33, 127) if not chr(b).isalnum() and b != 39]] = True
    start[1:] |= letter[data[:-1]] & mark[data[1:]]
    return start


def uncut(start: np.ndarray, data: np.ndarray, offset: np.ndarray, tokens: list[bytes]) -> None:
    """Take out the cuts within texts that hold one of the tokenizer's own ``tokens``, which
    only the whole text shows; ``start`` is changed in place."""
    body = data.tobytes()
    for token in tokens:
        at = body.find(token)
        while at >= 0:
            text = int(np.searchsorted(offset, at, "right")) - 1
            end = int(offset[text + 1]) if text + 1 < len(offset) else len(body)
            start[offset[text] + 1:end] = False
            at = body.find(token, max(end, at + 1))


def piece_encoder(tokenizer):
    """Encodes lists of pieces; plain words go straight to the tokenizer's model."""
    model, letters = tokenizer.model, byte_letters()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        result = []
        for piece in pieces:
            text = piece.decode()
            if text[:1] == " " and text[1:].isalpha():
                result.append([t.id for t in model.tokenize(piece.decode("latin-1").translate(letters))])
            else:
                result.append(tokenizer.encode(text, add_special_tokens=False).ids)
        return result

    return encode


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) with a byte-level BPE tokenizer
    file, append ``end_id`` to each, and write the ids to files in ``folder``.

    Returns the list of files: ``path, part, n_docs, n_tokens, before``, ``before`` being the
    number of ids in earlier files.  The tokenizer's own tokens in a text, such as an end mark,
    get their ids, as the library gives them by default.  Null texts count as empty; rows without ``doc_id``
    come first, and rows with equal ids are ordered by text.  A task that is run again writes a new file, and only files of the list
    count.
    """

    def write(batches):
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        scanner, encode = Scanner(), piece_encoder(tokenizer)
        own = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/tokens-{part:06d}-{uuid.uuid4().hex[:12]}.zst"
        system, inner = opened(folder)
        inner = f"{inner.rstrip('/')}/{path.rsplit('/', 1)[1]}"
        writer, sink, docs_seen, ids_seen = None, None, 0, 0
        for block in blocks(batches, size=1 << 20):
            if writer is None:
                system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                sink = system.open_output_stream(inner, compression=None)
                writer = TokenFileWriter(sink)
            data, offset = text_bytes(block.column("text"))
            start = token_starts(data, offset[:-1][offset[:-1] < len(data)]) if len(data) else data
            uncut(start, data, offset[:-1], own)
            tokens, before = encode_block(scanner, data, offset[:-1], start, tokenizer_file, encode)
            before = np.r_[before, len(tokens)]
            counts = np.diff(before)
            tokens = np.insert(tokens, before[1:], np.uint32(end_id))
            writer.add(block.column("doc_id").fill_null(int(NO_ID)).to_numpy(), counts + 1, tokens)
            docs_seen, ids_seen = docs_seen + block.num_rows, ids_seen + len(tokens)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "part": [part], "n_docs": [docs_seen], "n_tokens": [ids_seen]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
                   .mapInArrow(write, "path string, part long, n_docs long, n_tokens long"), "token-files")
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))


def read_tokens(spark: SparkSession, files: DataFrame, wanted: Collection[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the wanted documents, or of all, from the files
    that ``write_tokens`` listed.  ``start`` counts the ids of all documents before it;
    ``ids`` are little-endian unsigned 32-bit integers."""

    def read(batches):
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                system, inner = opened(path)
                with system.open_input_file(inner) as source:
                    reader = TokenFileReader(source)
                    places = iter(reader.before if wanted is None else reader.before[:-1][np.isin(reader.doc_ids, list(wanted))])
                    rows, held = [], 0
                    for doc_id, ids in reader.documents(wanted):
                        rows.append((None if doc_id == NO_ID else doc_id, before + int(next(places)), len(ids), ids.tobytes()))
                        held += len(ids)
                        if held > 1 << 20:
                            yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "start", "n_tokens", "ids"), map(list, zip(*rows)))), SCHEMA)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "start", "n_tokens", "ids"), map(list, zip(*rows)))), SCHEMA)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "before").repartition(parts, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
