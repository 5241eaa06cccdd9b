"""Token ids as binary files of compressed byte planes.

Ids stand in fixed-size blocks. A block's bytes are transposed, so that all
lowest bytes come first, then all second-lowest, and so on; each plane is
compressed on its own. High planes are nearly constant and take almost no room.

A file is: the planes; the footer, a zstandard frame of little-endian 64-bit
integers; the footer's length in 8 bytes; and `MAGIC`. The footer holds the
number of ids, blocks and documents, the id size, the block index (each plane's
compressed length), then doc ids and token counts of the documents. The index
table lists the files in document order with the ids before each; it is written
last and names finished files only, so files of lost tasks are never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.files import one_task_each, read_file, write_stream
from stockflow.llm.words import byte_of_character, utf8_rows

MAGIC = b"IDPLANES"
ID_BYTES = 4
BLOCK_IDS = 1 << 16
#: Encoded words that a task remembers.
REMEMBERED = 500_000
#: What byte-level tokenizers take apart before they ask their model, for visible ASCII: contractions, letters, digits, other marks.
PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^ A-Za-z0-9]+")
FILE_COLUMNS = "first_doc bigint, path string, n_ids bigint, n_docs bigint"


class UnsafeCut(Exception):
    """A space that follows white space doesn't always start a new token."""


class WordIds(dict):
    """The ids of each word with the white space before it, as little-endian 32-bit integers.

    Byte-level tokenizers never join a character with the white space that
    follows it, so a text may be cut there and each distinct word be encoded
    once. `lead` is a space, which belongs to the word's first token, or a line
    feed, which is a token. Words of letters, words of visible ASCII characters and words
    around a line feed are cut here; others go to the tokenizer as a whole.
    """

    joined = staticmethod(b"".join)

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    @staticmethod
    def packed_tokens(tokens: list) -> bytes:
        return array("I", [t.id for t in tokens]).tobytes()

    def __init__(self, tokenizer: Tokenizer, lead: str = " "):
        super().__init__()
        self.tokenizer, self.model, self.lead = tokenizer, tokenizer.model, lead
        self.model_text = {byte: character for character, byte in byte_of_character().items()}
        self.marks = {mark: self.ids_of(mark) for mark in ".,\n"}
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.lines = self if lead == "\n" else type(self)(tokenizer, "\n")

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            data = self.ids_of(" " + word) if self.lead == " " else self.marks["\n"] + self.ids_of(word)
        elif not word or word[-1].isspace():
            raise UnsafeCut
        elif word[-1] in ".," and word[:-1].isalpha():
            data = self[word[:-1]] + self.marks[word[-1]]
        elif self.is_visible(word):
            data = self.ids_of_parts(" " + word) if self.lead == " " else self.marks["\n"] + self.ids_of_parts(word)
        else:
            before, _, after = word.partition("\n")
            if before and after and not before[-1].isspace() and not after[0].isspace():
                data = self[before] + self.lines[after]
            else:
                data = self.encoded(self.lead + word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = data
        return data

    def is_visible(self, word: str) -> bool:
        """Whether a word has visible ASCII characters only, and none of the tokens that are never cut."""
        return word.isascii() and word.isprintable() and not any(token in word for token in self.added)

    def ids_of_parts(self, text: str) -> bytes:
        return self.joined(map(self.ids_of, PARTS.findall(text)))

    def encoded(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids_of(self, piece: str) -> bytes:
        """The ids of a text that the tokenizer doesn't cut before it asks its model."""
        if piece.isascii() and piece != "\n":
            visible = piece.replace(" ", self.model_text[0x20])
        else:
            visible = piece.encode().decode("latin-1").translate(self.model_text)
        return self.packed_tokens(self.model.tokenize(visible))

    def of_text(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise UnsafeCut
            head = self.ids_of_parts(first) if self.is_visible(first) else self.encoded(first)
            return head + self.joined(map(self.__getitem__, rest))
        except UnsafeCut:
            return self.encoded(text)


class WordCounts(WordIds):
    """The same with the number of ids in place of the ids."""

    joined = staticmethod(sum)
    packed = packed_tokens = staticmethod(len)


class PlaneWriter:
    """Writes one file; holds one block of ids and the document index."""

    def __init__(self, uri: str):
        self.out, self.rest = write_stream(uri), bytearray()
        self.n_ids, self.lengths, self.docs, self.counts = 0, [], [], []

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append(doc_id)
        self.counts.append(len(ids) // ID_BYTES)
        self.rest += ids
        size, done = BLOCK_IDS * ID_BYTES, 0
        while len(self.rest) - done >= size:
            self.write_block(bytes(self.rest[done : done + size]))
            done += size
        del self.rest[:done]

    def write_block(self, data: bytes) -> None:
        self.n_ids += len(data) // ID_BYTES
        for plane in np.frombuffer(data, np.uint8).reshape(-1, ID_BYTES).T:
            packed = zstandard.compress(plane.tobytes(), 1)
            self.lengths.append(len(packed))
            self.out.write(packed)

    def close(self) -> None:
        if self.rest:
            self.write_block(bytes(self.rest))
        footer = [self.n_ids, len(self.lengths) // ID_BYTES, len(self.docs), ID_BYTES, *self.lengths, *self.docs, *self.counts]
        packed = zstandard.compress(np.array(footer, "<i8").tobytes())
        self.out.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
        self.out.close()


def read_footer(file) -> dict:
    end = file.size()
    file.seek(end - 16)
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a file of token planes")
    length = int.from_bytes(tail[:8], "little")
    file.seek(end - 16 - length)
    numbers = np.frombuffer(zstandard.decompress(file.read(length)), "<i8")
    n_ids, blocks, n_docs, id_bytes = map(int, numbers[:4])
    lengths, docs, counts = np.split(numbers[4:], [blocks * id_bytes, blocks * id_bytes + n_docs])
    return {"n_ids": n_ids, "id_bytes": id_bytes, "lengths": lengths.reshape(blocks, id_bytes), "docs": docs, "counts": counts}


def read_blocks(file, footer: dict, first: int = 0) -> Iterator[bytes]:
    """The ids' bytes block by block, from block number `first` on."""
    file.seek(int(footer["lengths"][:first].sum()))
    for lengths in footer["lengths"][first:]:
        planes = [np.frombuffer(zstandard.decompress(file.read(int(n))), np.uint8) for n in lengths]
        yield np.stack(planes, axis=1).tobytes()


def read_documents(uri: str) -> Iterator[tuple[int, int, int]]:
    """(doc_id, n_tokens, crc32) of a file's documents, from its ids; one block is held at a time."""
    with read_file(uri) as file:
        footer = read_footer(file)
        blocks, block, at = read_blocks(file, footer), b"", 0
        for doc_id, count in zip(footer["docs"].tolist(), footer["counts"].tolist(), strict=True):
            crc, left = 0, count * footer["id_bytes"]
            while left:
                if at == len(block):
                    block, at = next(blocks), 0
                piece = memoryview(block)[at : at + left]
                crc, at, left = zlib.crc32(piece, crc), at + len(piece), left - len(piece)
            yield doc_id, count, crc


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every text, in ascending doc_id order, into files under `folder`; returns the index table.

    A null or empty text has only the end id. Repeated rows are all written.
    Rows without a doc_id come first, under the smallest 64-bit integer. Other
    columns are ignored. An empty table gives an empty index.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, writer, uri = end_id.to_bytes(ID_BYTES, "little"), None, f"{folder}/{uuid.uuid4().hex}.planes"
        for batch in batches:
            if writer is None:
                ids, writer = WordIds(Tokenizer.from_str(shared.value)), PlaneWriter(uri)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_rows(batch.column("text")), strict=True):
                writer.add(doc_id, ids.of_text(text.decode(errors="replace")) + end)
        if writer:
            writer.close()
            yield pa.record_batch({"first_doc": [writer.docs[0]], "path": [uri], "n_ids": [writer.n_ids], "n_docs": [len(writer.docs)]})

    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id")
    ordered = docs.select(doc_id, "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = f"{folder}/index"
    ordered.mapInArrow(write, FILE_COLUMNS).write.parquet(index)
    files = docs.sparkSession.read.schema(FILE_COLUMNS).parquet(index)
    earlier = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of an index table."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                docs, counts, crcs = map(np.array, zip(*read_documents(path), strict=True))
                yield pa.record_batch({"doc_id": docs, "start": start + np.cumsum(counts) - counts, "n_tokens": counts, "ids_crc32": crcs})

    return one_task_each(index.select("path", "start")).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
