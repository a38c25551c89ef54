"""Tokenising whole texts quickly and exactly with a library tokenizer.

A byte-level tokenizer splits a text into pre-tokens that never reach across a
space into the word after it, so a text can be cut before such spaces and each
part tokenised by itself.  Parts repeat a lot: every distinct one is given to
the library once and looked up afterwards.
"""

from __future__ import annotations

import json
import re
from collections import ChainMap, Counter
from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: A character before which a space may be cut: no white space of any kind, no control or format character.
_WORD_START = r"[^\s\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]"
_STARTS_WORD = re.compile(_WORD_START)
_BEFORE_WORD = re.compile(f" (?={_WORD_START})")

#: Lines of other characters than white space and control characters, but for a space at the start.
_LINES = re.compile(f" ?{_WORD_START}+(?:\n{_WORD_START}+)+")

#: Distinct parts that one Python worker remembers; about 250 bytes each.
REMEMBERED = 1_000_000
#: Longer parts are rare and are not remembered.
LONGEST_REMEMBERED = 100
#: Parts that the library gets at a time.
PARTS_AT_ONCE = 4000


class PartCache:
    """What ``compute`` makes of the parts of texts, once for each distinct part.

    ``compute`` gets a list of parts, each with the space before it, and returns a value
    for each.  At most about ``remembered`` parts are kept: when half of that is reached, these
    become the older ones, of which only those used again stay for longer.
    """

    def __init__(self, compute: Callable[[list[str]], list], remembered: int = REMEMBERED):
        self.compute = compute
        self.remembered = remembered
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def value(self, part: str) -> object | None:
        """What is known of a part, given without the space before it."""
        found = self.known.get(part)
        return self.older.get(part) if found is None else found

    def look_up(self, batch: list[str]) -> tuple[list, list[list[str]], Mapping[str, object]]:
        """For each text, the value of what comes before its first cut and its other parts; and their values."""
        if len(self.known) > self.remembered // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        runs = [text.split(" ") for text in batch]
        firsts = [run.pop(0) for run in runs]
        new = set().union(*runs).difference(known)
        # Few characters start parts, so these are looked at, not every part.
        no_word = {start for start in {part[:1] for part in new} if not _STARTS_WORD.match(start)}
        if no_word and (odd := {part for part in new if part[:1] in no_word}):  # cut again, only before words
            for i, run in enumerate(runs):
                if not odd.isdisjoint(run):
                    firsts[i], *runs[i] = _BEFORE_WORD.split(batch[i])
            new = set().union(*runs).difference(known)
        if older:
            again = [part for part in new if part in older]
            known.update(zip(again, map(older.__getitem__, again)))
            new.difference_update(again)
        values = self.compute([*firsts, *(" " + part for part in new)])
        long = {}
        for part, value in zip(new, values[len(firsts) :]):
            (known if len(part) <= LONGEST_REMEMBERED else long)[part] = value
        return values[: len(firsts)], runs, ChainMap(known, long) if long else known


class TextTokenizer:
    """A tokenizer file of the ``tokenizers`` library, applied to whole texts without added special tokens."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(self.library.to_str())
        splitter = spec["pre_tokenizer"] or {}
        #: Only such tokenizers allow cutting before words; all others get whole texts.
        self.by_parts = (
            spec["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.line_end = self._encode("\n")
        self._ids = PartCache(self._encode_parts, remembered)
        self._counts = PartCache(lambda parts: [len(ids) // 4 for ids in self._encode_parts(parts)], remembered)

    def _encode(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each part.

        A line end between two parts is a token of its own.  So parts without other white space
        inside than single line ends go to the library together, and the ids are cut at the line
        ends between the parts.
        """
        found = {part: None for part in parts}
        plain = [part for part in found if part and (part.isprintable() or _LINES.fullmatch(part)) and " " not in part[1:]]
        if len(self.line_end) == 4:
            line_end = int.from_bytes(self.line_end, "little")
            for start in range(0, len(plain), PARTS_AT_ONCE):
                group = plain[start : start + PARTS_AT_ONCE]
                joined = self.library.encode_batch_fast(["\n".join(group)], add_special_tokens=False)[0]
                ids = np.array(joined.ids, "<u4")
                ends = np.flatnonzero(ids == line_end)
                lines = np.cumsum([part.count("\n") + 1 for part in group])
                if len(ends) == lines[-1] - 1:
                    ends = ends[lines[:-1] - 1]
                    packed = ids.tobytes()
                    bounds = zip([0, *(4 * ends + 4).tolist()], [*(4 * ends).tolist(), len(packed)])
                    found.update((part, packed[a:b]) for part, (a, b) in zip(group, bounds))
        return [self._encode(part) if found[part] is None else found[part] for part in parts]

    def _whole(self, text: str) -> bool:
        return not self.by_parts or any(token in text for token in self.special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        whole = {i: self._encode(text) for i, text in enumerate(texts) if self._whole(text)}
        firsts, runs, ids = self._ids.look_up(["" if i in whole else text for i, text in enumerate(texts)])
        return [
            whole[i] if i in whole else first + b"".join(map(ids.__getitem__, run))
            for i, (first, run) in enumerate(zip(firsts, runs))
        ]

    def count(self, texts: list[str]) -> list[int]:
        """Each text's number of tokens: the pieces of each distinct part, times how often the text has it."""
        whole = {i: len(self._encode(text)) // 4 for i, text in enumerate(texts) if self._whole(text)}
        firsts, runs, pieces = self._counts.look_up(["" if i in whole else text for i, text in enumerate(texts)])
        return [
            whole[i] if i in whole else first + sum(times * pieces[part] for part, times in Counter(run).items())
            for i, (first, run) in enumerate(zip(firsts, runs))
        ]


@lru_cache(maxsize=2)
def text_tokenizer(path: str) -> TextTokenizer:
    """One tokenizer per file and Python worker, so that later tasks find the parts of earlier ones."""
    return TextTokenizer(path)
