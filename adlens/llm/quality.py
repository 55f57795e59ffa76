"""Quality rules: repetition and length, and how well public vocabularies fit a text."""

import base64
import os
import re
from array import array
from collections.abc import Iterator
from sys import getsizeof
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from adlens.llm.common import stored
from adlens.llm.tokens import MEMORY, forget_when_idle, kept_between_tasks

PIECES_FILE = "piece_bpe_32k.model"
MULTI_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before the ranks of ``MULTI_FILE`` apply.
MULTI_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Rows that go back to Spark together with their texts.
ROWS_AT_ONCE = 1000


class Band(NamedTuple):
    """Values of a text's measures that are accepted in any corpus; what lies outside is rejected."""

    least_chars: float  # characters per token
    most_chars: float
    most_fallback: float  # share of tokens that stand for single bytes
    least_entropy: float  # bits per token, for texts of at least ENTROPY_TOKENS tokens


ENTROPY_TOKENS = 200

#: A text may lie so many robust standard deviations below its language's median of characters per token.
DEVIATIONS = 3
#: A deviation counts as this share of the median at least, so that many copies of a text do not narrow it to nothing.
LEAST_DEVIATION = 0.01
#: Languages with fewer documents have no limit of their own.
LANGUAGE_DOCUMENTS = 30

#: By language code. The other entries are for scripts, and serve texts in any other language.
BANDS = {
    "en": Band(1.6, 8.0, 0.05, 4.0),
    "de": Band(1.5, 8.0, 0.08, 4.0),
    "fr": Band(1.4, 8.0, 0.08, 4.0),
    "es": Band(1.4, 8.0, 0.08, 4.0),
    "latin": Band(1.2, 8.0, 0.15, 4.0),
    "cyrillic": Band(1.0, 7.0, 0.15, 4.0),
    "other": Band(0.25, 7.0, 0.95, 3.0),
}
_CYRILLIC = re.compile("[Ѐ-ԯ]+")
_LATIN = re.compile("[A-Za-zÀ-ɏ]+")


def script_of(text: str) -> str:
    """The script that most letters of a text have."""
    latin, cyrillic = (sum(map(len, p.findall(text))) for p in (_LATIN, _CYRILLIC))
    others = sum(map(str.isalpha, text)) - latin - cyrillic
    return "other" if others > max(latin, cyrillic) else "cyrillic" if cyrillic > latin else "latin"


class Pieces:
    """Words under two vocabularies: piece ids with byte fallback, and token counts of a multilingual one."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES_FILE))
        with open(os.path.join(folder, MULTI_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.multi = tiktoken.Encoding("multi", pat_str=MULTI_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.array([self.model.is_byte(i) or self.model.is_unknown(i) for i in range(self.model.get_piece_size())])
        self.known: dict[str, bytes] = {}
        self.counts: dict[str, int] = {}
        self.size, self.older = 0, (self.known, self.counts)

    def _learn(self, words: list[str]) -> None:
        """Remember words. Those that were not asked for since half of the memory was last full are forgotten."""
        if self.size > MEMORY // 2:
            self.older, self.known, self.counts, self.size = (self.known, self.counts), {}, {}, 0
        known, counts = self.older
        back = [w for w in words if w in known]
        self.known.update((w, known[w]) for w in back)
        self.counts.update((w, counts[w]) for w in back)
        new = [w for w in words if w not in known]
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.known[word] = array("H", ids).tobytes()
            self.counts[word] = len(self.multi.encode_ordinary(" " + word))
        self.size += sum(map(getsizeof, words)) + 250 * len(words)

    def encode(self, words: list[str]) -> tuple[np.ndarray, int]:
        """The piece ids of the words, and how many tokens the multilingual vocabulary needs for them."""
        distinct = set(words)
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new if self.size <= MEMORY // 2 else list(distinct))
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint16)
        return ids, sum(map(self.counts.__getitem__, words))


def pieces(folder: str) -> Pieces:
    """The process's vocabularies."""
    return kept_between_tasks(Pieces, folder)


def repeated_window_words(words: list[str]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, n = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = n[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def measure(text: str | None, lang: str | None, vocabulary: Pieces, bands: dict[str, Band] = BANDS) -> tuple:
    """The values of ``quality_rules`` for one text, in the order of its columns, before its language's limit applies.

    The language follows as a last value. For a text without one, it is the script.
    """
    text = text or ""
    words = [w.decode() for w in text.encode().split()]  # on bytes: ASCII white space only
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACE))
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    n_repeat = repeated_window_words(words)
    base_failed = n_words < 50 or 100 * n_repeat > 50 * n_words

    ids, n_multi = vocabulary.encode(words)
    n = max(1, len(ids))
    counts = np.bincount(ids)
    share = counts[counts > 0] / n
    chars, fallback, entropy = word_chars / n, float(vocabulary.is_byte[ids].sum()) / n, float(-(share * np.log2(share)).sum())
    known = lang if lang in bands else script_of(text)
    band = bands[known]
    fits = (band.least_chars <= chars <= band.most_chars and fallback <= band.most_fallback
            and (len(ids) < ENTROPY_TOKENS or entropy >= band.least_entropy))
    return (n_words, word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), n_repeat, base_failed,
            fits and not base_failed, chars, fallback, entropy, word_chars / max(1, n_multi), lang or known)


COLUMNS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "chars_per_token": "double", "byte_fallback": "double",
    "token_entropy": "double", "multi_chars_per_token": "double",
}


def language_limits(measured: DataFrame) -> DataFrame:
    """The fewest characters per token that a text of each language may have.

    Takes rows of ``_language`` and ``_chars``. The limit is the median less
    ``DEVIATIONS`` robust standard deviations over all rows of the language.
    Values are counted in steps of 0.001, so no language's rows are gathered.
    """
    counts = measured.groupBy("_language", F.round("_chars", 3).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    middle = counts.groupBy("_language").agg(F.expr("percentile(value, 0.5D, n)").alias("middle"), F.sum("n").alias("docs"))
    spread = (
        counts.join(middle.where(F.col("docs") >= LANGUAGE_DOCUMENTS), "_language").groupBy("_language", "middle")
        .agg((1.4826 * F.expr("percentile(abs(value - middle), 0.5D, n)")).alias("deviation"))
    )
    deviation = F.greatest("deviation", LEAST_DEVIATION * F.col("middle"))
    return stored(spread.select("_language", (F.col("middle") - DEVIATIONS * deviation).alias("_limit")), "language-limits")


def quality_rules(docs: DataFrame, vocabularies: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Measure each document and decide whether it is fit for training.

    Returns ``doc_id`` and the columns of ``COLUMNS``. A text fails the base rule
    with fewer than 50 words, or with more than half of its words in repeated
    three-word windows. The others are kept if characters per token, the share of
    byte-fallback tokens and the tokens' entropy lie in the band of the text's
    language, or else of its script, and if a multilingual vocabulary does not
    need unusually many tokens for the language (see ``language_limits``). Text
    that a public vocabulary can only spell out in fragments or bytes is rarely
    prose.

    ``vocabularies`` is the folder with the vocabulary files; by default the
    environment variable TOKENIZER_DIR names it. The texts are read once, and
    their measures are stored. A null text has no words and is rejected. A table
    without ``lang_col`` is judged by script.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema[id_col].dataType.simpleString()
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "string": pa.string()}
    columns = COLUMNS | {"_language": "string"}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(folder)
        for batch in forget_when_idle(batches):
            rows = [measure(t.as_py(), lang.as_py(), vocabulary) for t, lang in zip(batch.column(1), batch.column(2))]
            values = zip(*rows) if rows else ((),) * len(columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, kinds[k]) for v, k in zip(values, columns.values()))], ["doc_id", *columns])

    lang = F.col(lang_col).cast("string") if lang_col in docs.columns else F.lit(None).cast("string")
    measured = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"), lang).mapInArrow(
            judge, f"doc_id {id_type}, " + ", ".join(f"{c} {k}" for c, k in columns.items())),
        "quality-measures",
    )
    limits = language_limits(measured.where("kept").select("_language", F.col("multi_chars_per_token").alias("_chars")))
    kept = F.expr("kept and multi_chars_per_token >= coalesce(_limit, 0)")
    return measured.join(limits, "_language", "left").select(
        "doc_id", *[kept.alias(c) if c == "kept" else c for c in COLUMNS])


def good_documents(docs: DataFrame, vocabularies: str | None = None, text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """The rows whose text ``quality_rules`` keeps, with all their columns.

    Rows that pass all but their language's limit are stored until it is known.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    text_at = docs.columns.index(text_col)
    lang_at = docs.columns.index(lang_col) if lang_col in docs.columns else None
    schema = StructType([*docs.schema.fields]).add("_language", StringType()).add("_chars", DoubleType())

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, kept, chars = pieces(folder), *map(list(COLUMNS).index, ("kept", "multi_chars_per_token"))
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in forget_when_idle(batches) for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            langs = batch.column(lang_at).to_pylist() if lang_at is not None else [None] * batch.num_rows
            rows = [measure(t.as_py(), lang, vocabulary) for t, lang in zip(batch.column(text_at), langs)]
            more = [pa.array([r[-1] for r in rows], pa.string()), pa.array([r[chars] for r in rows], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], schema.names).filter(
                pa.array([r[kept] for r in rows], pa.bool_()))

    fitting = stored(docs.mapInArrow(choose, schema), "fitting-documents")
    limits = language_limits(fitting.select("_language", "_chars"))
    return (
        fitting.join(limits, "_language", "left").where("_chars >= coalesce(_limit, 0)")
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
