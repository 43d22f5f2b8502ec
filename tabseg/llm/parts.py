"""Texts of any length in parts of a size that a task can hold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple


class Part(NamedTuple):
    """A stretch of one text: ``before`` are the characters ahead of it, ``last`` tells whether it ends the text."""

    key: Any
    text: str
    before: str
    last: bool


def cut_texts(texts: Iterable[tuple[Any, str | None]], size: int, ends: str) -> Iterator[list[Part]]:
    """(key, text) pairs in lists of about ``size`` characters; long texts are cut after one of ``ends``.

    A null text is empty, and every text has at least one part.
    """
    waiting, gathered = [], 0
    for key, text in texts:
        text, at, end = text or "", 0, 0
        while end < len(text) or not end:
            end = at + size
            if end < len(text):
                end = 1 + max(text.rfind(c, at, end) for c in ends)
                if end == 0:  # nowhere to cut in this stretch
                    end = 1 + min((f for c in ends if (f := text.find(c, at)) >= 0), default=len(text))
            waiting.append(Part(key, text[at:end], text[max(at - 8, 0):at], end >= len(text)))
            gathered, at = gathered + len(waiting[-1].text) + 1, end
            if gathered >= size:
                yield waiting
                waiting, gathered = [], 0
    if waiting:
        yield waiting
