"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library."""

import gc
import os
import re
from array import array
from collections.abc import Callable, Iterator
from string import punctuation
from sys import getsizeof
from threading import Timer
from typing import Any

import pyarrow as pa

#: Unicode's white space. A token of the supported vocabularies never spans a step from a word to white space.
_SPACE = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Bytes of remembered words that one process holds at most.
MEMORY = 160 << 20
#: What an entry takes beside its key and value.
_ENTRY = 100

#: A process without a task keeps its vocabulary for so long.
IDLE_SECONDS = 2.0

_in_use: dict[tuple, Any] = {}
_timers: list[Timer] = []


def _forget() -> None:
    """Drop the kept vocabulary and give its memory back to the system."""
    _in_use.clear()
    gc.collect()  # an encoder and its remembered words refer to each other
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def kept_between_tasks(make: Callable[[str], Any], path: str) -> Any:
    """``make(path)``, kept by the process until it asks for another one.

    Spark reuses Python processes. Only what the last task used stays, so that the
    vocabularies of successive jobs don't add up.
    """
    while _timers:
        _timers.pop().cancel()
    kept = _in_use.get((make, path))
    if kept is None:
        _forget()
        kept = _in_use[make, path] = make(path)
    return kept


def forget_when_idle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task. After the last one, what the process keeps goes if no task asks for it soon.

    Idle Python processes live on while later jobs need the executor's memory.
    """
    yield from batches
    timer = Timer(IDLE_SECONDS, _forget)
    timer.daemon = True
    _timers.append(timer)
    timer.start()


class _Memo(dict):
    """Remembers what ``make`` returns for each key, within ``budget`` bytes.

    When half of the budget is full, its entries step back. Those asked for again
    return, and the others go when the next half is full.
    """

    def __init__(self, make: Callable[[str], bytes], budget: int):
        super().__init__()
        self.make, self.half, self.size, self.older = make, budget // 2, 0, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if self.size > self.half:
            self.older = dict(self)
            self.clear()
            self.size = 0
        self.size += getsizeof(key) + getsizeof(value) + _ENTRY
        self[key] = value
        return value


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the ids of each chunk.

    A chunk is a word with the white space before it. Words repeat, so most
    chunks are looked up. The ids equal those of the whole text for any
    tokenizer whose pre-tokens end where white space begins.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenize = self.tokenizer.model.tokenize
        self.drops_case, self.drops_space = (self._whole("a") == self._whole(x) for x in ("A", " a"))
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the model spells each byte.
        self.letters = {b: c for x in map(chr, range(0x800)) for b, c in zip(x.encode(), spell(x)[0][0])}
        self.chunks = _Memo(self._learn, MEMORY // 4)
        #: By what follows a space; a line feed takes the place of the space.
        self.spaced = _Memo(lambda rest: self._learn(rest if rest[0] == "\n" else " " + rest), MEMORY // 4 * 3)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, chunk: str) -> bytes:
        """Encode a new chunk. Words of Latin letters come straight from the model.

        ASCII marks after a letter or digit, and a line feed before one, are tokens
        of their own, so the word between them is shared.
        """
        word = chunk[1:] if chunk[0] == " " else chunk
        if word.isalpha() and (word.isascii() or max(word) <= "\xff"):
            spelled = word.lower() if self.drops_case else word
            if not word.isascii():
                spelled = spelled.encode().decode("latin-1").translate(self.letters)
            if word is not chunk and not self.drops_space:
                spelled = self.letters[32] + spelled
            return array("I", [token.id for token in self.tokenize(spelled)]).tobytes()
        stem = chunk.rstrip(punctuation)
        if stem != chunk and stem[-1:].isalnum() and stem[-1] <= "\xff":
            after_space = stem[0] == " " and stem[1] != "\n"
            return (self.spaced[stem[1:]] if after_space else self.chunks[stem]) + self.chunks[chunk[len(stem):]]
        if chunk[0] == "\n" and chunk[1:2].isalnum():
            return self.chunks["\n"] + self.chunks[chunk[1:]]
        return self._whole(chunk)

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of a text; a null text has none."""
        if not text:
            return b""
        if any(map(text.__contains__, self.special)):  # they are ids of their own, wherever they stand
            return self._whole(text)
        if " ".join(text.split()) == text.replace("\n", " "):  # words are one space or line feed apart
            first, *others = text.replace("\n", " \n").split(" ")
            return self.chunks[first] + b"".join(map(self.spaced.__getitem__, others))
        return b"".join(map(self.chunks.__getitem__, _CHUNK.findall(text)))


def encoder(path: str) -> ChunkEncoder:
    """The process's encoder for a tokenizer file."""
    return kept_between_tasks(ChunkEncoder, path)
