"""Token counting with a cache keyed by content digest, so each distinct text is encoded once."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, sha2, struct, unhex

from varitide.llm.arrays import iter_chunks
from varitide.llm.documents import DOC_KEY, to_keyed_docs
from varitide.operators.joins import salted_join
from varitide.runtime import stage
from varitide.sources.files import glob_folder

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens long"
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_LENGTH = 64
# A space that follows a visible character and is not the text's last character.
_WORD_BREAK = re.compile(r" (?<=[\w!-~] )(?=.)", re.DOTALL)


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file, held in memory so executors need no local copy."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"a tokenizer file must end in .json or .model: {path}")
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Hash everything that affects token counts: file contents, library and library version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts tokens without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            return _build_sentencepiece_counter(
                sentencepiece.SentencePieceProcessor(model_proto=self.content)
            )
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(
    model: sentencepiece.SentencePieceProcessor,
) -> Callable[[str], int]:
    """Build a token counter that caches per-word counts when they sum to the exact total.

    This holds if the model preserves all spaces, prepends one to its input, and has no piece that
    spans a word and the following space.
    """

    def count(text: str) -> int:
        return len(model.encode(text))

    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if model.normalize(" a  b ") != "▁▁a▁▁b▁" or any(
        "▁" in p.lstrip("▁") for p in pieces
    ):
        return count
    cached_count = lru_cache(_WORD_CACHE_SIZE)(count)
    return lambda text: sum(
        cached_count(word) if len(word) <= _MAX_CACHED_WORD_LENGTH else count(word)
        for word in _WORD_BREAK.split(text)
    )


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` flag for each row.

    Text digests are joined to the cached counts for this tokenizer version. On a cache miss, one
    text per digest is encoded and its count is appended to the cache.

    Normalisation never affects tokenization: null text is treated as empty and has no tokens.
    Rows with null or duplicate ids and duplicate rows are all preserved. Extra columns are
    ignored, empty input returns no rows, and texts are never truncated.

    Args:
        cache_dir: A directory shared by all executors. It stores digests and counts, never text.
            Sequential runs can share it, even with different tokenizers.
    """
    version_dir = f"{cache_dir}/tokenizer={tokenizer.version()}"
    texts = to_keyed_docs(docs)
    digest = unhex(sha2("text", 256)).alias("digest")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = stage(texts.select("doc_id", *DOC_KEY, digest, n_bytes))
    unique_digests = stage(
        digests.groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min(struct(*DOC_KEY)).alias("first"))
        .join(_read_cached_counts(docs.sparkSession, version_dir), "digest", "left")
    )

    misses = unique_digests.filter(col("stored").isNull()).select("first.*")
    uncached = (
        texts.drop("doc_id")
        .dropDuplicates(DOC_KEY)
        .join(stage(misses), DOC_KEY, "left_semi")
    )
    count_batches = partial(_count_batch_tokens, tokenizer)
    new_counts = stage(
        uncached.select(digest, "text").mapInArrow(count_batches, _CACHE_SCHEMA)
    )
    if not new_counts.isEmpty():
        new_counts.write.parquet(version_dir, mode="append")

    counts = unique_digests.join(new_counts, "digest", "left").drop("first")
    return salted_join(
        digests.drop(*DOC_KEY), counts, ["digest"], size="copies"
    ).select(
        "doc_id",
        "n_bytes",
        coalesce("stored", "n_tokens").alias("n_tokens"),
        col("stored").isNotNull().alias("cached"),
    )


def _read_cached_counts(spark: SparkSession, version_dir: str) -> DataFrame:
    """Read one ``stored`` count per digest, dropping duplicates left by interrupted runs."""
    if glob_folder(spark, version_dir, "part-*"):
        entries = spark.read.schema(_CACHE_SCHEMA).parquet(version_dir)
    else:
        entries = spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("stored"))


def _count_batch_tokens(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = None
    for chunk in iter_chunks(batches, "text"):
        counter = counter or tokenizer.counter()
        counts = pa.array(map(counter, chunk["text"].to_pylist()), pa.int64())
        yield pa.record_batch({"digest": chunk["digest"], "n_tokens": counts})
