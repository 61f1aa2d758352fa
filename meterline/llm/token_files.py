"""Token ids of a corpus as flat binary files that training jobs can memory-map.

A folder of token files holds, for every part of the corpus in ascending
``doc_id`` order, three flat little-endian files:

* ``part-00000.ids``: the token ids of its documents one after the other,
  unsigned, 16 bits wide if the vocabulary allows it, else 32;
* ``part-00000.starts``: for each document, and for the end, the 64-bit offset
  of its first id within the part;
* ``part-00000.docs``: the 64-bit ``doc_id`` of each document.

``parts.parquet`` lists the parts with their sizes and ``base``, the number of
ids in all parts before, so that a document's place in the whole corpus is its
part's base plus its start.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.bpe import SPACE_RUN, SPLIT, byte_characters

# How a missing doc_id is written.
NO_ID = -(2**63)
TEXTS_AT_ONCE = 1000
PIECES_AT_ONCE = 100_000
# Encoded pieces that a worker remembers, some 150 bytes each.
PIECES_KEPT = 1_000_000


def mounted_path(folder: str) -> str:
    """The path of a folder in a mounted file system, which memory mapping needs."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder that all executors share, not {folder}")
    return url.path


class LibraryEncoder:
    """Whole texts to ids with the tokenizers library, which gets the new pieces of many texts in one call."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = "<u2" if max(vocabulary.values()) < 1 << 16 else "<u4"
        space = next(character for character, byte in byte_characters().items() if byte == ord(" "))
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[at for token, at in vocabulary.items() if token[0] == space]] = True
        self.plain: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str] | None:
        """The pieces to encode as they are, or None for a text that can be cut at each of its spaces.

        No word of the split pattern crosses a cut.  A text with special tokens is
        one piece.
        """
        if any(content in text for content in self.special):
            return [text]
        return SPLIT.findall(text) if SPACE_RUN.search(text) else None

    def encode_once(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, straight from the library."""
        return [np.array(found.ids, self.dtype) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, plain: set[str], spaced: list[str]) -> None:
        """Encode the pieces that are not known yet; ``spaced`` has each piece once.

        Pieces that follow a space are encoded as one text.  They hold no other
        space, so each begins where a token does that starts with one.
        """
        for known in (self.plain, self.spaced):
            if len(known) > PIECES_KEPT:
                known.clear()
        new = list(plain.difference(self.plain))
        self.plain.update(zip(new, (ids.tobytes() for ids in self.encode_once(new))))
        new = [piece for piece in spaced if piece not in self.spaced]
        for low in range(0, len(new), PIECES_AT_ONCE):
            part = new[low : low + PIECES_AT_ONCE]
            [ids] = self.encode_once([" " + " ".join(part)])
            edges = (ids.itemsize * np.append(np.flatnonzero(self.opens[ids]), len(ids))).tolist()
            data = ids.tobytes()
            self.spaced.update(zip(part, (data[start:end] for start, end in zip(edges, edges[1:]))))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.

        Texts cut at their spaces are handled as arrays: each different piece is
        looked up once, and its ids are copied to every place where it stands.
        """
        cuts = [self.cut(text) for text in texts]
        at_spaces = [text for text, pieces in zip(texts, cuts) if pieces is None]
        words = pc.split_pattern(pa.array(at_spaces, pa.large_string()), " ")
        edges = words.offsets.to_numpy()
        after_space = np.ones(edges[-1], bool)
        after_space[edges[:-1]] = False
        first = words.values.take(words.offsets[:-1]).to_pylist()
        others = words.values.filter(pa.array(after_space)).dictionary_encode()
        spaced = others.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(set(first).union(*filter(None, cuts)), spaced)

        # The number of each word's piece, and the ids of all these pieces in a row.
        piece = np.empty(len(after_space), np.int64)
        piece[after_space] = others.indices.to_numpy()
        piece[edges[:-1]] = len(spaced) + np.arange(len(first))
        known = [*map(self.spaced.__getitem__, spaced), *map(self.plain.__getitem__, first)]
        ids = np.frombuffer(b"".join(known), self.dtype)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // ids.itemsize
        starts = np.cumsum(sizes) - sizes

        # Where each word's ids begin in the result, and at the end its length.
        places = np.concatenate([[0], np.cumsum(sizes[piece])])
        moved = np.repeat(starts[piece] - places[:-1], sizes[piece])
        data = ids[moved + np.arange(places[-1])].tobytes()
        bounds = (ids.itemsize * places[edges]).tolist()
        found = (data[start:end] for start, end in zip(bounds, bounds[1:]))
        return [next(found) if pieces is None else b"".join(map(self.plain.__getitem__, pieces)) for pieces in cuts]


@lru_cache(maxsize=2)
def encoder_for(tokenizer_json: str) -> LibraryEncoder:
    """One encoder per vocabulary and Python worker."""
    return LibraryEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every text to ``folder``, each document closed by ``end_id``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    ``folder`` must be new and reachable by every executor as a mounted path.
    Each task writes one part under a temporary name and then renames it, so a
    repeated task replaces its own part as a whole.

    A null text counts as empty and has only the end id.  A null ``doc_id`` is
    written first; rows that share a ``doc_id`` are documents of their own.
    """
    path = mounted_path(folder)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        task = TaskContext.get()
        stem = f"{path}/part-{task.partitionId():05d}"
        attempt = f".{task.taskAttemptId()}"
        os.makedirs(path, exist_ok=True)
        count = place = 0
        with (
            open(stem + ".ids" + attempt, "wb") as ids_file,
            open(stem + ".starts" + attempt, "wb") as starts_file,
            open(stem + ".docs" + attempt, "wb") as docs_file,
        ):
            for batch in batches:
                lengths = []
                for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    texts = [text or "" for text in batch.column("text")[low : low + TEXTS_AT_ONCE].to_pylist()]
                    for ids in encoder.encode_all(texts):
                        ids_file.write(ids + end)
                        lengths.append(len(ids) // len(end) + 1)
                starts = place + np.concatenate([[0], np.cumsum(lengths, dtype="<i8")]).astype("<i8")
                starts_file.write(starts[:-1].tobytes())
                docs_file.write(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                place, count = int(starts[-1]), count + len(lengths)
            starts_file.write(pack("<q", place))
        for kind in (".ids", ".starts", ".docs"):
            os.replace(stem + kind + attempt, stem + kind)
        yield pa.record_batch(
            {
                "part": pa.array([task.partitionId()], pa.int32()),
                "documents": pa.array([count], pa.int64()),
                "ids": pa.array([place], pa.int64()),
                "id_bytes": pa.array([len(end)], pa.int32()),
            }
        )

    parts = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "part int, documents long, ids long, id_bytes int")
    )
    parts.write.parquet(f"{folder}/sizes.parquet")
    # One row per part: a small table, whose running total gives the bases.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.sparkSession.read.parquet(f"{folder}/sizes.parquet").where("documents > 0")
    sizes.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/parts.parquet")


def read_token_files(spark: SparkSession, folder: str, documents_per_batch: int = 2000) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers at any file width.
    """
    path = mounted_path(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            stem = f"{path}/part-{part['part']:05d}"
            ids = np.memmap(stem + ".ids", dtype=f"<u{part['id_bytes']}", mode="r")
            starts = np.memmap(stem + ".starts", dtype="<i8", mode="r")
            docs = np.memmap(stem + ".docs", dtype="<i8", mode="r")
            for low in range(0, len(docs), documents_per_batch):
                high = min(low + documents_per_batch, len(docs))
                edges = starts[low : high + 1].tolist()
                own = np.array(docs[low:high])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(own, pa.int64(), mask=own == NO_ID),
                        "start": pa.array(starts[low:high] + part["base"], pa.int64()),
                        "n_tokens": pa.array(np.diff(starts[low : high + 1]), pa.int64()),
                        "token_ids": pa.array(
                            [ids[a:b].astype("<u4").tobytes() for a, b in zip(edges, edges[1:])], pa.binary()
                        ),
                    }
                )

    parts = spark.read.parquet(f"{folder}/parts.parquet").select("part", "id_bytes", "base")
    spread = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
