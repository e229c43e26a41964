"""Aligns the tokens of two tokenizers over whole texts, as products of sparse matrices.

Every tokenizer has an incidence matrix of tokens by bytes.  Its product with the transpose of
the other one's links all tokens that share a byte; products of the matrices of tokens by
groups, which end where both tokenizers end a token, link all tokens of a group.

Neither tokenizer joins a space with what stands before it, so a text falls into segments that
are aligned on their own, each distinct one once.  Documents by segments, times segments by
links, then gives the links of every document.

Documents are taken in blocks.  A block keeps its three matrices in one row, and only the
distinct links of a block are shuffled to count them over all documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.llm.tables import releasing, saved
from cartlift.session import ship_package

BLOCK_BYTES = 1 << 20  # text of a block
TERMS_AT_ONCE = 1 << 22  # summands of a product held at a time
CACHED_LETTERS = 1 << 21  # of segments whose alignment a task keeps
LINE_LETTERS = 1 << 10  # of segments tokenized in one go
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space that follows something other than white space starts a segment, unless it ends the text.
SEGMENT = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*(?: \Z)?")


@dataclass
class Rows:
    """A sparse matrix in compressed rows: row ``i`` has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lengths(cls, lengths: np.ndarray, columns: np.ndarray | None = None) -> Rows:
        """Ones in ``columns``, or in columns from 0 on, with ``lengths`` of them in each row."""
        starts = np.concatenate(([0], np.cumsum(lengths)))
        columns = np.arange(starts[-1]) if columns is None else columns
        return cls(starts, columns, np.ones(len(columns), np.int64))

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=width))))
        return Rows(starts, np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[order], self.values[order])

    def products(self, other: Rows) -> Iterator[Rows]:
        """Gustavson's product with ``other``, some rows at a time: every row sums the rows of
        ``other`` that its columns name."""
        terms = np.diff(other.starts)[self.columns]
        before = np.concatenate(([0], np.cumsum(terms)))[self.starts]
        i, n = 0, len(self.starts) - 1
        while i < n:
            j = max(i + 1, int(np.searchsorted(before, before[i] + TERMS_AT_ONCE, "right")) - 1)
            own = slice(self.starts[i], self.starts[j])
            counts, columns = terms[own], self.columns[own]
            last = np.cumsum(counts)
            taken = np.arange(before[j] - before[i]) + np.repeat(other.starts[columns] - last + counts, counts)
            row = np.repeat(np.repeat(np.arange(j - i), np.diff(self.starts[i : j + 1])), counts)
            column, value = other.columns[taken], other.values[taken] * np.repeat(self.values[own], counts)
            order = np.lexsort((column, row))
            row, column, value = row[order], column[order], value[order]
            fresh = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (column[1:] != column[:-1])))[: len(row)])
            yield Rows(np.searchsorted(row[fresh], np.arange(j - i + 1)), column[fresh], np.add.reduceat(value, fresh) if len(fresh) else value)
            i = j

    def __matmul__(self, other: Rows) -> Rows:
        parts = list(self.products(other))
        lengths = [np.diff(part.starts) for part in parts]
        starts = np.concatenate(([0], np.cumsum(np.concatenate([np.empty(0, np.int64), *lengths]))))
        return Rows(starts, *(np.concatenate([np.empty(0, np.int64), *(getattr(p, c) for p in parts)]) for c in ("columns", "values")))

    def rows(self, chosen: np.ndarray) -> Rows:
        lengths = np.diff(self.starts)[chosen]
        starts = np.concatenate(([0], np.cumsum(lengths)))
        taken = np.arange(starts[-1]) + np.repeat(self.starts[chosen] - starts[:-1], lengths)
        return Rows(starts, self.columns[taken], self.values[taken])

    def times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(self.values * vector[self.columns])))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


class Entries:
    """The bytes of a vocabulary's entries, by id."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.array([len(e) for e in entries])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(entries), np.uint8)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - ends + sizes, sizes)]


class Aligner:
    """Tokenizes segments with both tokenizers and links their tokens.

    ``first`` is the file of a byte-level BPE that splits words by the pattern ``WORDS`` and
    numbers its entries in the order of their merges; ``second`` is a SentencePiece model with
    byte fallback, which puts a space before the text by itself.
    """

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import pre_tokenizers

        # Byte-level vocabularies write printable bytes as themselves and all others, in order,
        # as the characters from U+0100 on.
        signs = sorted(pre_tokenizers.ByteLevel.alphabet())
        shown = [ord(s) for s in signs if ord(s) < 256]
        hidden = sorted(set(range(256)) - set(shown))
        byte = dict(zip(shown, shown)) | {ord(s): b for s, b in zip(signs[len(shown) :], hidden)}
        with open(first, encoding="utf-8") as file:
            stored = json.load(file)
        entries, special = stored["model"]["vocab"], {t["content"] for t in stored["added_tokens"]}
        # Ids follow the order of merges, so they serve as ranks.
        ranks = {bytes(byte[ord(c)] for c in entry): i for entry, i in entries.items() if entry not in special}
        self.first = Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        decoded = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        by_id = {i: entry for entry, i in ranks.items()}
        self.entries = [Entries([by_id.get(i, b"") for i in range(max(by_id) + 1)]), Entries(decoded)]
        self.written = [f"{i}{mark}" for i in range(max(len(e.sizes) for e in self.entries)) for mark in ",|;"]
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.held = 0
        self.groups: list[str | None] = []
        self.measures = np.empty((len(MEASURES), 0), np.int64)
        self.links = Rows.of_lengths(np.empty(0, np.int64))

    def places(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Rows of the segments of each text in ``groups``, ``measures`` and ``links``, which stay
        valid until the next call."""
        if self.held > CACHED_LETTERS:
            self._forget()
        known = len(self.index)
        found = [np.array([*map(self.index.__getitem__, segments)], np.int64) for segments in texts]
        new = list(islice(self.index, known, None))
        self.held += sum(map(len, new))
        if new:
            self._align(new)
        return found

    def _tokenize(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of both tokenizers for all texts, several of them encoded in one go.

        After white space, a space would not start a segment, so nothing follows it.
        """
        lines, start, held = [], 0, 0
        for i, text in enumerate(texts, 1):
            held += len(text)
            if held > LINE_LETTERS or text[-1].isspace():
                lines.append("".join(texts[start:i]))
                start, held = i, 0
        lines.append("".join(texts[start:]))
        lines = [line for line in lines if line]
        ids = [[self.first.encode_ordinary(line) for line in lines], self.second.encode([line[1:] for line in lines], num_threads=1)]
        return [np.fromiter(chain.from_iterable(own), np.int64) for own in ids]

    def _align(self, texts: list[str]) -> None:
        """Adds segments, each of which starts with a space.  If a tokenizer does not give back
        the bytes of one, it has no tokens and its groups are None."""
        lines = [text.encode() for text in texts]
        tokens = self._tokenize(texts)
        whole = np.frombuffer(b"".join(lines), np.uint8)
        lossy: set[int] = set()
        if not all(np.array_equal(of.bytes_of(flat), whole) for of, flat in zip(self.entries, tokens)):
            for i, (text, line) in enumerate(zip(texts, lines)):
                if any(of.bytes_of(flat).tobytes() != line for of, flat in zip(self.entries, self._tokenize([text]))):
                    lossy.add(i)
                    lines[i] = b""
            tokens = self._tokenize([text for i, text in enumerate(texts) if i not in lossy])
        borders = np.cumsum([len(line) for line in lines])
        n = len(texts)
        sizes = [of.sizes[flat] for of, flat in zip(self.entries, tokens)]
        links = Rows.of_lengths(sizes[0]) @ Rows.of_lengths(sizes[1]).transposed(int(sizes[0].sum()))
        ends = [np.cumsum(size) for size in sizes]
        owner = [np.searchsorted(borders, e) for e in ends]
        both = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(both, e) for e in ends]
        by_group = [Rows.of_lengths(np.ones(len(g), np.int64), g) for g in group]
        shared = np.concatenate([np.empty(0, np.int64), *(np.diff(p.starts) for p in by_group[0].products(by_group[1].transposed(len(both))))])
        linked = np.diff(links.starts)
        firsts = np.flatnonzero(np.diff(group[0], prepend=-1))
        weights = [(owner[0], None), (owner[1], None), (owner[0][firsts], None), (owner[0], linked), (owner[0], shared)]
        measures = np.array([np.bincount(of, weight, n) for of, weight in weights]).astype(np.int64)
        pairs = (np.repeat(tokens[0], linked) << 32) | tokens[1][links.columns]
        self.groups += [None if i in lossy else text for i, text in enumerate(self._write(tokens, group, owner, n))]
        self.measures = np.concatenate((self.measures, measures), axis=1)
        starts = np.concatenate((self.links.starts, self.links.starts[-1] + np.cumsum(measures[3])))
        self.links = Rows(starts, np.concatenate((self.links.columns, pairs)), np.ones(starts[-1], np.int64))

    def _write(self, tokens: list[np.ndarray], group: list[np.ndarray], owner: list[np.ndarray], n: int) -> list[str]:
        """The groups of ``n`` segments as text, each group with a semicolon at its end."""
        side = np.repeat([0, 1], [len(t) for t in tokens])
        ids, groups, owners = np.concatenate(tokens), np.concatenate(group), np.concatenate(owner)
        order = np.lexsort((side, groups))
        ids, side, groups, owners = ids[order], side[order], groups[order], owners[order]
        last = np.ones(len(ids), bool)
        last[:-1] = (side[1:] != side[:-1]) | (groups[1:] != groups[:-1])
        parts = [*map(self.written.__getitem__, (3 * ids + np.where(last, 1 + side, 0)).tolist())]
        cuts = np.searchsorted(owners, np.arange(n + 1)).tolist()
        return ["".join(parts[i:j]) for i, j in zip(cuts, cuts[1:])]


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
MATRICES = ("text_starts", "text_segments", "text_times", "segment_starts", "segment_links", "segment_times")
BLOCK = (
    f"groups array<string>, {', '.join(f'{m} array<bigint>' for m in MEASURES)}, {', '.join(f'{m} array<int>' for m in MATRICES)}, "
    "links array<bigint>, totals array<bigint>"
)


def _block(aligner: Aligner, texts: list[bytes | None], digest: bool) -> list[np.ndarray | list]:
    """The columns of ``BLOCK`` for some texts."""
    codes = aligner.places([SEGMENT.findall(" " + text.decode()) if text else [] for text in texts])
    strings = [[aligner.groups[i] for i in c.tolist()] for c in codes]
    lossy = [None in own for own in strings]
    codes = [c[:0] if lost else c for c, lost in zip(codes, lossy)]
    groups = ["" if lost else "".join(own)[:-1] for own, lost in zip(strings, lossy)]
    if digest:
        groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
    segments, local = np.unique(np.concatenate([np.empty(0, np.int64), *codes]), return_inverse=True)
    width = len(segments)
    text_of = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    cells, times = np.unique(text_of * max(width, 1) + local, return_counts=True)
    by_text = Rows(np.searchsorted(cells, np.arange(len(texts) + 1) * max(width, 1)), cells % max(width, 1), times)
    own = aligner.links.rows(segments)
    links, place = np.unique(own.columns, return_inverse=True)
    by_segment = Rows(own.starts, place, own.values)
    often = np.bincount(by_text.columns, by_text.values, width)
    totals = np.bincount(place, np.repeat(often, np.diff(by_segment.starts)), len(links)).astype(np.int64)
    return [
        groups,
        *(by_text.times(m[segments]) for m in aligner.measures),
        *(by_text.starts, by_text.columns, by_text.values, by_segment.starts, by_segment.columns, by_segment.values),
        *(links, totals),
    ]


def _blocks(docs: DataFrame, first: str, second: str, key: str, text: str, digest: bool) -> DataFrame:
    """Documents in blocks of about ``BLOCK_BYTES``, a row each: keys, measures and matrices."""
    schema = docs.select(F.array(F.col(key)).alias("keys")).schema.simpleString()[7:-1].replace("keys:", "keys ", 1) + ", " + BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)

        def pack(keys: list[pa.Array], texts: list) -> pa.RecordBatch:
            columns = [pa.array(c, pa.string()) if isinstance(c, list) else pa.array(c) for c in _block(aligner, texts, digest)]
            columns[1 + len(MEASURES) : -2] = [c.cast(pa.int32()) for c in columns[1 + len(MEASURES) : -2]]
            lists = [pa.ListArray.from_arrays([0, len(c)], c) for c in (pa.concat_arrays(keys), *columns)]
            return pa.RecordBatch.from_arrays(lists, names=["keys", *(f.split()[0] for f in BLOCK.split(", "))])

        keys, texts, held = [], [], 0
        for batch in batches:
            start = 0
            for i, value in enumerate(batch.column(1).to_pylist()):
                texts.append(value)
                held += len(value or b"")
                if held > BLOCK_BYTES:
                    yield pack([*keys, batch.column(0).slice(start, i + 1 - start)], texts)
                    keys, texts, held, start = [], [], 0, i + 1
            keys.append(batch.column(0).slice(start))
        if texts:
            yield pack(keys, texts)

    return docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(releasing(run), schema)


def _link_sums(blocks: DataFrame, key: str) -> DataFrame:
    """One row a document, with its links' counts summed: documents by segments, times segments
    by links, times the counts of the links."""
    kept = ["keys", "groups", *MEASURES]
    names = [key, "groups", *MEASURES, "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].values for n in batch.schema.names}
                numbers = {n: row[n].to_numpy() for n in (*MATRICES, "count", "best")}
                by_text = Rows(*(numbers[m] for m in MATRICES[:3]))
                by_segment = Rows(*(numbers[m] for m in MATRICES[3:]))
                sums = [by_text.times(by_segment.times(numbers[n])) for n in ("best", "count")]
                yield pa.RecordBatch.from_arrays([*(row[n] for n in kept), *map(pa.array, sums)], names=names)

    field = blocks.schema["keys"].dataType.elementType.simpleString()
    schema = f"`{key}` {field}, groups string, {', '.join(f'{m} bigint' for m in (*MEASURES, 'n_best', 'count_sum'))}"
    return blocks.select(*kept, *MATRICES, "count", "best").mapInArrow(releasing(run), schema)


def align_tokens(
    docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text", digest: bool = False
) -> DataFrame:
    """How the tokens of two tokenizers (see ``Aligner``) cover every text, one row a document.

    ``groups`` lists the ids between places where both end a token, as ``a1,a2|b1;a3|b2,b3``, or
    its SHA-256 (``digest``).  ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups,
    ``n_links`` pairs of tokens that share a byte, ``n_shared`` pairs in one group.  Over all
    documents, every pair of ids is linked a number of times: ``count_sum`` adds these counts up
    over a document's links, and ``n_best`` counts the links that are the most frequent one of
    their second id.

    Texts that are null or empty, or that a tokenizer does not give back byte by byte, have no
    tokens: zeros and an empty ``groups``.  Every row counts, also a repeated one.
    """
    ship_package(docs.sparkSession)
    blocks = _blocks(docs, first, second, key, text, digest).withColumn("block", F.monotonically_increasing_id())
    blocks = saved(blocks, "alignment-blocks", rows_at_once=4)
    linked = blocks.select(F.explode(F.arrays_zip("links", "totals")).alias("x")).select("x.*")
    counts = saved(linked.groupBy("links").agg(F.sum("totals").alias("count")), "alignment-links")
    # One row for each id of the second tokenizer at most.
    token = F.col("links").bitwiseAND(F.lit((1 << 32) - 1))
    most = F.broadcast(counts.groupBy(token.alias("token")).agg(F.max("count").alias("most")))
    judged = counts.join(most, token == most["token"]).select("links", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    known = (
        blocks.select("block", F.posexplode("links").alias("place", "links"))
        .join(judged, "links")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known"))
        .select("block", F.col("known.count").alias("count"), F.col("known.best").alias("best"))
    )
    whole = blocks.join(known, "block", "left")
    return _link_sums(whole.withColumns({c: F.coalesce(c, F.array().cast("array<bigint>")) for c in ("count", "best")}), key)


def document_alignments(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece vocabulary over all documents.

    ``tokenizers`` is the folder of their files, by default what TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = (f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return align_tokens(docs, *files, digest=True).withColumnRenamed("groups", "groups_sha256")
