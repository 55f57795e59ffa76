"""Files of token ids in a word-aligned code that numpy decodes in whole blocks.

A file is a row of segments. A segment holds whole documents and consists of

- a header of six unsigned 32-bit integers: documents, ids (two, low part
  first), ranked ids, blocks and words;
- the documents' ids (signed 64-bit), a byte each that is 1 where the id is
  null, and their numbers of token ids (unsigned 64-bit);
- the ranked token ids, most frequent first, and each block's number of words
  (both unsigned 32-bit);
- the words (unsigned 64-bit).

All numbers are little-endian. Token ids are coded as their rank in the
segment's frequency table, so common ids need few bits. A word's top four bits
select how many ranks it holds and how wide they are. Selector 0 escapes: that
word holds one token id itself, which is not in the table. Blocks of 1,024 ids
begin with a new word, so the blocks of a segment are coded and decoded side by
side.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.files import open_existing, open_new, task_per_file
from adlens.llm.tokens import encoder, forget_when_idle
from adlens.sources.tables import new_work_dir

BLOCK = 1024
#: Ids after which a segment ends with the current document.
SEGMENT = 1 << 20
#: Ranks in a word, by selector. A rank has the largest whole number of bits that fits 60 bits.
PER_WORD = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTH = 60 // PER_WORD
_PAD = int(PER_WORD.max())
_HEADER = struct.Struct("<6I")


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The frequency table, the words of each block and the words of some token ids."""
    seen = np.bincount(ids) if len(ids) else np.zeros(1, np.int64)
    order = np.argsort(-seen, kind="stable")
    ranked = order[: np.count_nonzero(seen > 1)]  # an id that occurs once is written as it is
    value_of, bits_of = np.arange(len(seen)), np.full(len(seen), 61, np.int8)
    value_of[ranked] = np.arange(len(ranked))
    bits_of[ranked] = np.frexp(value_of[ranked].astype(np.float64))[1]

    blocks = -(-len(ids) // BLOCK)

    def laid_out(table: np.ndarray) -> np.ndarray:
        """The table's entry for each id, with a block to a row."""
        flat = np.zeros(blocks * BLOCK, table.dtype)
        flat[: len(ids)] = table[ids]
        return np.pad(flat.reshape(blocks, BLOCK), ((0, 0), (0, _PAD)))

    value, bits = laid_out(value_of), laid_out(bits_of)

    # For each position, the selector that holds most ranks: the widest of the next n ranks must fit.
    # Where a selector fits, all later ones do, because they hold fewer and wider ranks.
    fitting = np.zeros(bits.shape, np.int8)
    widest, span = bits, 1
    for s in range(len(PER_WORD) - 1, 0, -1):
        more = int(PER_WORD[s]) - span
        if more:
            span += more
            widest = np.hstack([np.maximum(widest[:, :-more], widest[:, more:]), widest[:, -more:]])
        fitting += widest <= WIDTH[s]
    selector = np.where(fitting > 0, len(PER_WORD) - fitting, 0)

    at, open_blocks, steps = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(open_blocks):
        chosen = selector[open_blocks, at[open_blocks]]
        steps.append((open_blocks, at[open_blocks], chosen))
        at[open_blocks] += PER_WORD[chosen]
        open_blocks = open_blocks[at[open_blocks] < BLOCK]
    block, start, chosen = (np.concatenate(x) if steps else np.zeros(0, np.int64) for x in (zip(*steps) if steps else ((),) * 3))
    by_block = np.argsort(block, kind="stable")
    block, start, chosen = block[by_block], start[by_block], chosen[by_block]
    words = chosen.astype(np.uint64) << np.uint64(60)
    at, flat = block * value.shape[1] + start, value.reshape(-1).view(np.uint64)
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        for k in range(PER_WORD[s]):
            words[mine] |= flat[at[mine] + k] << np.uint64(k * WIDTH[s] if s else 0)
    return ranked.astype("<u4"), np.bincount(block, minlength=blocks).astype("<u4"), words.astype("<u8")


def decode_blocks(n_ids: int, ranked: np.ndarray, block_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The token ids that ``encode_blocks`` has coded."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    block = np.repeat(np.arange(len(block_words)), block_words)
    held = PER_WORD[chosen]
    before = np.cumsum(held) - held
    first = np.cumsum(block_words, dtype=np.int64) - block_words
    start = before - before[first][block] if len(words) else before
    out = np.zeros((len(block_words), BLOCK + _PAD), np.uint32)
    for s in np.unique(chosen):
        mine = np.flatnonzero(chosen == s)
        payload = words[mine] & np.uint64((1 << 60) - 1)
        if s == 0:
            out[block[mine], start[mine]] = payload
            continue
        for k in range(PER_WORD[s]):
            rank = (payload >> np.uint64(k * WIDTH[s])) & np.uint64((1 << int(WIDTH[s])) - 1)
            out[block[mine], start[mine] + k] = ranked[rank.astype(np.int64)] if len(ranked) else 0
    return out[:, :BLOCK].reshape(-1)[:n_ids]


def write_segment(out, doc_ids: list[int | None], coded: list[bytes]) -> None:
    """Append documents, each with its token ids as little-endian 32-bit integers."""
    ids = np.frombuffer(b"".join(coded), "<u4")
    ranked, block_words, words = encode_blocks(ids)
    out.write(_HEADER.pack(len(coded), len(ids) & 0xFFFFFFFF, len(ids) >> 32, len(ranked), len(block_words), len(words)))
    out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes())
    out.write(np.array([x is None for x in doc_ids], "u1").tobytes())
    out.write(np.array([len(x) // 4 for x in coded], "<u8").tobytes())
    for part in (ranked, block_words, words):
        out.write(part.tobytes())


def read_segments(source) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """For each segment of a file: document ids, their numbers of token ids, and all token ids."""
    def take(kind: str, n: int) -> np.ndarray:
        return np.frombuffer(source.read(np.dtype(kind).itemsize * n), kind)

    while header := source.read(_HEADER.size):
        docs, low, high, n_ranked, n_blocks, n_words = _HEADER.unpack(header)
        doc_ids, null, sizes = take("<i8", docs), take("u1", docs), take("<u8", docs).astype(np.int64)
        ranked, block_words, words = take("<u4", n_ranked), take("<u4", n_blocks), take("<u8", n_words)
        yield ([None if gone else x for x, gone in zip(doc_ids.tolist(), null)], sizes,
               decode_blocks(low + (high << 32), ranked, block_words, words))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents and write their token ids to files, in ascending order of document id.

    Returns one row per file: ``path``, ``n_docs``, ``n_ids`` and ``start``, the
    number of ids in all files before it. Each document ends with ``end_id``.
    ``folder`` must be reachable by every executor; by default it is a new one in
    the shared work folder. Ids are integers. A null id comes first, rows with
    equal ids follow each other, and a null text has the end id alone. An empty
    table gives no files.
    """
    folder = folder or new_work_dir(docs.sparkSession, "token-files")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = first = None
        n_docs = n_ids = held = 0
        doc_ids, coded = [], []
        encode = encoder(tokenizer).encode
        for batch in forget_when_idle(batches):
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if out is None:
                    path, out = open_new(folder, ".ids")
                    first = doc_id.as_py()
                doc_ids.append(doc_id.as_py())
                coded.append(encode(text.as_py()) + end)
                n_docs += 1
                held += len(coded[-1]) // 4
                if held >= SEGMENT:
                    write_segment(out, doc_ids, coded)
                    n_ids += held
                    held, doc_ids, coded = 0, [], []
        if out is not None:
            if coded:
                write_segment(out, doc_ids, coded)
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first": pa.array([first], pa.int64()), "n_docs": [n_docs],
                                              "part": [int(path.rpartition("/")[2][:6])], "n_ids": [n_ids + held]})

    files = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "path string, first long, n_docs long, part long, n_ids long"),
        "token-file-list",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    return files.select("path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files back: one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_existing(path) as source:
                    for doc_ids, sizes, ids in read_segments(source):
                        ends = np.cumsum(sizes)
                        data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                        crc = [zlib.crc32(data[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        start += int(ends[-1])

    return task_per_file(files.select("path", "start")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
