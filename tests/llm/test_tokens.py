"""What a Python process keeps between tasks."""

import time
from weakref import ref

import pytest

from adlens.llm import tokens


class Vocabulary:
    """Refers to itself, as an encoder does through its remembered words."""

    def __init__(self, path: str):
        self.path, self.learn = path, self.__init__


@pytest.fixture(autouse=True)
def nothing_kept():
    tokens._forget()
    yield
    tokens._forget()


def test_a_vocabulary_is_gone_before_the_next_one_is_made():
    first = ref(tokens.kept_between_tasks(Vocabulary, "first"))
    alive = []

    def make(path):
        alive.append(first() is not None)
        return Vocabulary(path)

    tokens.kept_between_tasks(make, "second")
    assert alive == [False]


def test_an_idle_process_drops_its_vocabulary(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.05)
    kept = ref(tokens.kept_between_tasks(Vocabulary, "first"))
    assert list(tokens.forget_when_idle(iter([1, 2]))) == [1, 2]
    deadline = time.monotonic() + 10
    while kept() is not None and time.monotonic() < deadline:
        time.sleep(0.02)
    assert kept() is None


def test_the_next_task_finds_the_vocabulary_of_the_last_one(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.5)
    kept = tokens.kept_between_tasks(Vocabulary, "first")
    list(tokens.forget_when_idle(iter([1])))
    assert tokens.kept_between_tasks(Vocabulary, "first") is kept
    time.sleep(0.8)
    assert tokens.kept_between_tasks(Vocabulary, "first") is kept
