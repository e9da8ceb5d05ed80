"""Token ids of documents in compressed files that open at any document.

A file holds one Zstandard frame per document with its ids as little-endian
unsigned 32-bit integers, then a frame with the doc_ids, then a seek table in
the layout of the seekable Zstandard format: compressed size, plain size and
checksum of every frame. A reader fetches the table and the doc_ids, and
then just the frames that it wants; any Zstandard tool can still unpack the
file from front to back.

Documents are range-partitioned by doc_id, and each task writes one file.
A task that is run again writes a new file; the manifest names the files of
the attempts that counted, and readers go by the manifest.

Rules for odd input: a null text counts as empty and gives just the end id;
documents with a null doc_id come first; rows that repeat a doc_id are kept,
ordered by a hash of their text; an empty table gives an empty manifest.
"""

from __future__ import annotations

import os
import posixpath
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tidemark.session import new_run_folder, ship_package
from tidemark.sources.tables import Tables

END_ID = 1

# Magic numbers of the seekable Zstandard format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FRAME_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
DOC_ENTRY = np.dtype([("doc_id", "<i8"), ("known", "u1")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to an open file and closes it with the seek table."""

    def __init__(self, out):
        self.out, self.entries, self.packer = out, [], zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def finish(self) -> None:
        table = np.array(self.entries, dtype=FRAME_ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Reads documents of one token file; only their own frames are fetched and unpacked."""

    FOOTER = 9

    def __init__(self, path: str):
        system, name = FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(self.FOOTER, size - self.FOOTER))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        length = count * FRAME_ENTRY.itemsize
        self.frames = np.frombuffer(self.file.read_at(length, size - self.FOOTER - length), FRAME_ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()
        self.documents = np.frombuffer(self._frame(count - 1), DOC_ENTRY)

    def _frame(self, i: int) -> bytes:
        data = self.unpacker.decompress(self.file.read_at(int(self.frames["packed"][i]), int(self.offsets[i])))
        if _checksum(data) != self.frames["checksum"][i]:
            raise ValueError(f"frame {i} is damaged")
        return data

    def ids(self, i: int) -> np.ndarray:
        """Token ids of the i-th document of the file."""
        return np.frombuffer(self._frame(i), "<u4")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Token ids of every document with this doc_id."""
        return [self.ids(i) for i in np.flatnonzero((self.documents["doc_id"] == doc_id) & (self.documents["known"] == 1))]


class Encoder:
    """Encodes texts with a tokenizer, each distinct word once where the tokenizer allows it.

    A tokenizer that drops white space gives a text the ids of its words one
    after the other. One that also ignores case and separates letters from
    other signs lets words be cut there, which leaves fewer distinct ones.
    Both are tried out first, the second for every character of the common
    alphabets; a text with any other character is encoded whole. Known words are
    kept, up to a limit.
    """

    MOST_KNOWN = 300_000
    BATCH_TEXTS = 4096
    SLICE_BYTES = 2 * 1024 * 1024
    # Latin, Greek and Cyrillic letters, and punctuation, currency and arrows.
    COMMON = (range(0xA0, 0x250), range(0x370, 0x530), range(0x1E00, 0x2000), range(0x2010, 0x2200))
    SIGNS = r"([^\p{L}\p{N}\s]+)"
    # Texts with contractions or special tokens keep their words as they are.
    UNCUT = r"'|<\|"

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.known = tokenizer, {}
        self.by_word = self._same("x y\n\t z", ["x", "y", "z"])
        self.by_sign = self.by_word and self._same("Xyz%,.41é-É", ["xyz", "%,.", "41é", "-", "é"])
        self.uncommon = self._uncommon()

    def _uncommon(self) -> str:
        """Pattern of the characters at which words may not be cut as usual."""
        common = [chr(code) for codes in self.COMMON for code in codes]
        # Each character between letters, signs, digits and blanks.
        whole = [f"a{c}b{c}.{c}1{c} {c} {c}{c},{c}" for c in common]
        words = [text.split() for text in (self._cut(pa.array(whole)) if self.by_sign else pa.array(whole)).to_pylist()]
        each = iter(self._ids([word for own in words for word in own]))
        cut = [b"".join(next(each) for _ in own) for own in words]
        safe = [c for c, ids, parts in zip(common, self._ids(whole), cut) if ids == parts]
        # Some column functions take the separators 1C to 1F for white space, a tokenizer may not.
        return "[^\x00-\x1b\x20-\x7f" + "".join(f"\\x{{{ord(c):x}}}" for c in safe) + "]"

    def _same(self, text: str, parts: list[str]) -> bool:
        whole, *each = self._ids([text, *parts])
        return whole == b"".join(each)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = []
        for i in range(0, len(texts), self.BATCH_TEXTS):
            batch = self.tokenizer.encode_batch_fast(texts[i : i + self.BATCH_TEXTS], add_special_tokens=False)
            found += [array("I", e.ids).tobytes() for e in batch]
        return found

    def _word_ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._ids([words[i] for i in new])):
            found[i] = ids
        if len(self.known) < self.MOST_KNOWN:  # common words come early
            self.known.update((words[i], found[i]) for i in new)
        return found

    def _cut(self, texts: pa.Array) -> pa.Array:
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), self.SIGNS, r" \1 ")
        return pc.if_else(pc.match_substring_regex(texts, self.UNCUT), texts, apart)

    def _encode_slice(self, texts: pa.Array) -> list[np.ndarray]:
        whole = pc.match_substring_regex(texts, self.uncommon)
        if not pc.any(whole).as_py():
            return self._encode_words(texts)
        found = self._encode_words(pc.if_else(whole, "", texts))
        odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for i, ids in zip(odd, self._ids(texts.take(pa.array(odd)).to_pylist())):
            found[i] = np.frombuffer(ids, "<u4")
        return found

    def _encode_words(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.utf8_split_whitespace(self._cut(texts) if self.by_sign else texts)
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary.to_pylist())
        sizes = np.array([len(b) // 4 for b in ids], dtype=np.int32)
        flat = np.frombuffer(b"".join(ids), "<u4")
        index = words.indices.to_numpy()
        lengths = sizes[index]
        ends = np.cumsum(lengths, dtype=np.int64)
        origin = (np.cumsum(sizes, dtype=np.int64) - sizes)[index]
        out = flat[np.repeat(origin - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        found = [out[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return found

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, a slice of the column at a time; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        slices = np.cumsum(pc.binary_length(texts).to_numpy()) // self.SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = texts.slice(a, b - a)
            if self.by_word:
                yield from self._encode_slice(part)
            else:
                yield from (np.frombuffer(ids, "<u4") for ids in self._ids(part.to_pylist()))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder per Python worker, so that its known words serve all tasks."""
    return Encoder(Tokenizer.from_str(tokenizer))


def _write_part(batches: Iterable[pa.RecordBatch], tokenizer: str, folder: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, writer, documents, total = None, None, [], 0
    part = TaskContext.get().partitionId()
    end = np.array([end_id], dtype="<u4")
    path = posixpath.join(folder, f"part-{part:06d}-{uuid.uuid4().hex[:12]}.ids.zst")
    for batch in batches:
        if not batch.num_rows:
            continue
        if writer is None:
            system, name = FileSystem.from_uri(path)
            system.create_dir(posixpath.dirname(name), recursive=True)
            writer = FrameWriter(system.open_output_stream(name, compression=None))
            encoder = _encoder(tokenizer)
        doc_ids = batch.column("doc_id")
        entries = np.zeros(len(doc_ids), DOC_ENTRY)
        entries["doc_id"], entries["known"] = pc.fill_null(doc_ids, 0).to_numpy(), doc_ids.is_valid().to_numpy(False)
        documents.append(entries)
        for ids in encoder.encode(batch.column("text")):
            writer.add(np.concatenate([ids, end]).tobytes())
            total += len(ids) + 1
    if writer is not None:
        index = np.concatenate(documents)
        writer.add(index.tobytes())
        writer.finish()
        writer.out.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [len(index)], "ids": [total]})


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode all `documents` into files below `folder`, in ascending doc_id order; returns the manifest.

    `tokenizer_path` is a tokenizer file of the tokenizers library, read here
    and sent to the tasks. `folder` must be reachable from every executor.
    Manifest: part, path, documents, ids and `start`, the ids in all parts
    before; it is stored beside the files.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
    (
        rows.repartitionByRange("doc_id", "_tie")
        .sortWithinPartitions("doc_id", "_tie")
        .select("doc_id", "text")
        .mapInArrow(
            partial(_write_part, tokenizer=tokenizer, folder=f"{folder}/files", end_id=end_id),
            "part long, path string, documents long, ids long",
        )
        .write.parquet(f"{folder}/manifest")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema("part long, path string, documents long, ids long").parquet(f"{folder}/manifest")
    return manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _read_parts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in frame.itertuples():
            file = TokenFile(part.path)
            n = len(file.documents)
            counts, sums = np.empty(n, np.int64), np.empty(n, np.int64)
            for i in range(n):
                ids = file.ids(i)
                counts[i], sums[i] = len(ids), zlib.crc32(ids.tobytes())
            doc_ids = pd.array(file.documents["doc_id"], dtype="Int64")
            doc_ids[file.documents["known"] == 0] = pd.NA
            starts = part.start + np.cumsum(counts) - counts
            yield pd.DataFrame({"doc_id": doc_ids, "start": starts, "n_tokens": counts, "ids_crc32": sums})


def token_file_contents(manifest: DataFrame) -> DataFrame:
    """One row per stored document, read back from the files: doc_id, start, n_tokens and ids_crc32."""
    parts = max(1, manifest.count())
    return (
        manifest.select("path", "start")
        .repartition(parts)
        .mapInPandas(_read_parts, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document into token files and report what the files hold.

    The default tokenizer is `word_bpe_49k.json` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    documents = Tables(spark, tables_dir).table("documents")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_contents(write_token_files(documents, path, new_run_folder(spark, "token-files")))
