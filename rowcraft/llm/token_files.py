"""Token-id files: the ids of many documents end to end, with Elias-Fano coded boundaries.

Documents are written in ascending key order, each followed by an end id. A
file is a sequence of blocks (see ``block_files``). A block holds a header, the
end offsets of its documents and their keys as two Elias-Fano sequences, and
one array of ids, 2 bytes each when the vocabulary allows it.

Defined results for odd rows: a null or empty text is one end id; rows with a
null key come first; repeated rows are written as often as they occur.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcraft.deploy import ship_package
from rowcraft.llm.block_files import new_folder, read_blocks, write_blocks
from rowcraft.llm.elias_fano import EliasFano
from rowcraft.llm.text_batches import text_slices
from rowcraft.sources.tables import load_table, work_dir

END_ID = 2
BLOCK_IDS = 1_000_000
# Format name, bytes per id, documents, of these without a key, ids, ids of earlier blocks of the file, smallest key.
HEADER = struct.Struct("<4sIQQQQq")
# Number count, low width, bytes of low bits, bytes of high bits.
SEQUENCE = struct.Struct("<QQQQ")
REMEMBERED = 1_000_000
ENDINGS = string.punctuation

# A word with the blank before it, or white space. The tokenizer never joins
# characters across these pieces, so each piece can be encoded once and kept.
# The class is Unicode white space.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer file, piece by piece."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        # Texts that spell out a special token are encoded whole, since that token may join several pieces.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Whether an id's token begins with a blank, which the vocabulary writes as this letter.
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian numbers."""
        if len(self.known) > REMEMBERED:
            # The pieces met first are mostly the frequent ones.
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        whole = [any(token in text for token in self.special) for text in texts]
        pieces = [[] if one else PIECES.findall(text) for one, text in zip(whole, texts, strict=True)]
        self.learn(set().union(*pieces).difference(self.known))
        return [self.encode([text])[0] if one else b"".join(map(self.known.__getitem__, some))
                for one, text, some in zip(whole, texts, pieces, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts straight from the tokenizer."""
        return [np.array(found.ids, dtype=self.dtype).tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces.

        The tokenizer separates the punctuation after a word from it, so the
        two are encoded apart. Words with their blank are encoded as one text;
        the ids of each begin at a token with a blank.
        """
        words, ended, rest = [], [], []
        for piece in pieces:
            if piece[-1] in ENDINGS and (word := piece.rstrip(ENDINGS))[-1:].isalnum():
                ended.append((piece, word, piece[len(word):]))
            else:
                (words if piece[0] == " " and piece[1:].strip() else rest).append(piece)
        if words:
            ids = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids
            ids = np.array(ids, dtype=self.dtype)
            starts = (np.append(np.flatnonzero(self.opens[ids]), len(ids)) * self.dtype.itemsize).tolist()
            self.known.update(zip(words, map(ids.tobytes().__getitem__, map(slice, starts[:-1], starts[1:])),
                                  strict=True))
        self.known.update(zip(rest, self.encode(rest), strict=True))
        if ended:
            self.learn({part for _, word, ending in ended for part in (word, ending)}.difference(self.known))
            self.known.update([(piece, self.known[word] + self.known[ending]) for piece, word, ending in ended])


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker process's encoder; its remembered pieces serve all tasks."""
    return TextEncoder(path)


def pack_block(keys: list[int | None], documents: list[bytes], dtype: np.dtype, before: int) -> bytes:
    """One block from keys in ascending order (nulls first) and the id bytes of their documents."""
    ends = np.cumsum([len(d) // dtype.itemsize for d in documents])
    present = np.array([k for k in keys if k is not None], dtype=np.int64)
    base = int(present[0]) if len(present) else 0
    parts = [HEADER.pack(b"TOKB", dtype.itemsize, len(keys), len(keys) - len(present), int(ends[-1]), before, base)]
    for sequence in (EliasFano.encode(ends), EliasFano.encode(present.astype(np.uint64) - np.uint64(base % 2 ** 64))):
        parts += [SEQUENCE.pack(sequence.count, sequence.low_width, len(sequence.low), len(sequence.high)),
                  sequence.low, sequence.high]
    return b"".join([*parts, *documents])


class TokenBlock:
    """Random access to the documents of one block."""

    def __init__(self, block: bytes) -> None:
        kind, width, self.count, self.keyless, self.ids, self.before, self.base = HEADER.unpack_from(block)
        if kind != b"TOKB":
            raise ValueError("not a block of token ids")
        at, sequences = HEADER.size, []
        for _ in range(2):
            count, low_width, low, high = SEQUENCE.unpack_from(block, at)
            at += SEQUENCE.size
            sequences.append(EliasFano(count, low_width, block[at:at + low], block[at + low:at + low + high]))
            at += low + high
        self.ends, self.numbers = sequences
        self.array = np.frombuffer(block, dtype=f"<u{width}", offset=at)

    def keys(self) -> list[int | None]:
        """Keys of all documents."""
        found = self.numbers.select(np.arange(self.numbers.count)) + np.uint64(self.base % 2 ** 64)
        return [None] * self.keyless + found.astype(np.int64).tolist()

    def bounds(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of the documents at the given places."""
        index = np.asarray(index)
        ends = self.ends.select(index).astype(np.int64)
        starts = np.where(index > 0, self.ends.select(np.maximum(index - 1, 0)).astype(np.int64), 0)
        return starts, ends


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids in ascending key order, one file per key range."""
    ship_package(docs.sparkSession)
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        end = np.array([end_id], dtype=encode.dtype).tobytes()
        keys, documents, size, before = [], [], 0, 0
        for batch in batches:
            for some_keys, texts in text_slices(batch):
                for one, ids in zip(some_keys.to_pylist(), encode([t or "" for t in texts]), strict=True):
                    keys.append(one)
                    documents.append(ids + end)
                    size += len(documents[-1]) // encode.dtype.itemsize
                    if size >= BLOCK_IDS:
                        yield one_block(pack_block(keys, documents, encode.dtype, before))
                        keys, documents, size, before = [], [], 0, before + size
        if keys:
            yield one_block(pack_block(keys, documents, encode.dtype, before))

    write_blocks(ordered.mapInArrow(run, "block binary"), path)


def one_block(block: bytes) -> pa.RecordBatch:
    """A batch of one row."""
    return pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["block"])


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Documents of token files: (key, start, n_tokens, ids_crc32, ids).

    ``start`` counts the ids of all documents before this one and ``ids_crc32``
    is the checksum of the ids as little-endian 32-bit numbers. ``ids`` is left
    out unless ``with_ids``.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, file in zip(batch.column(0), batch.column(1), strict=True):
                block = TokenBlock(packed.as_py())
                starts, ends = block.bounds(np.arange(block.count))
                ids = [block.array[a:b] for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array([file.as_py()] * block.count), pa.array(block.keys(), pa.int64()),
                           pa.array(starts + block.before), pa.array(ends - starts),
                           pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64())]
                if with_ids:
                    columns.append(pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = StructType.fromDDL("file string, key long, place long, n_tokens long, ids_crc32 long"
                                + ", ids array<int>" * with_ids)
    work_dir(spark)
    rows = read_blocks(spark, path).mapInArrow(run, schema).checkpoint()
    # Files hold consecutive key ranges, so the ids before a file are those of the files with smaller keys.
    earlier = Window.orderBy(F.asc_nulls_first("first_key")).rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.min(F.struct(F.col("key").isNotNull(), "key"))["key"].alias("first_key"),
                                      F.sum("n_tokens").alias("total"))
             .select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start")))
    return rows.join(files, "file").select(
        F.col("key").alias(key), (F.col("file_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32",
        *["ids"] * with_ids)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and list every document as read back from them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to TOKENIZER_DIR.
    """
    path = new_folder(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(load_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path, with_ids=False)
