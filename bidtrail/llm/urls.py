"""Allow or block URLs with glob rules, evaluated together by a bit-parallel automaton.

See Baeza-Yates and Gonnet, "A New Approach to Text Searching" (1992), and Navarro and Raffinot,
"Flexible Pattern Matching in Strings" (2002).

A glob must match the entire canonical URL (the host followed by the path). ``?`` matches one
character and ``*`` matches any number of characters; neither matches a slash. ``**`` matches
anything, and a backslash escapes the next character.
"""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.buffers import lengths_to_offsets
from bidtrail.llm.text import ascii_lower, empty_if_null

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*\*|.", re.DOTALL)
# Each task matches URLs in batches whose automaton states fit in this many 64-bit words.
_STATE_WORDS_PER_BATCH = 2**18


class Rule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs matching any of its ``globs``."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from (verdict, host, path) that match a path prefix on a host and its subdomains.

    Rules are named host + path and sorted longest first, with block rules winning ties.
    """
    rules = []
    for verdict, host, path in sites:
        if not path.startswith("/"):
            raise ValueError(f"the path of the rule for {host} must start with a slash")
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", host + path)
        rules.append(Rule(host + path, verdict, (f"{escaped}**", f"*.{escaped}**")))
    return sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    host, path = (
        F.regexp_extract(empty_if_null(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Add host, path, the name of the first ``rule`` that matches ``url``, and the ``verdict``.

    Existing columns with these names are replaced. Each row is evaluated in full and independently,
    and no rows are dropped. If no rule matches, rule is null and the verdict is ``default``. Null or
    malformed URLs are treated as empty strings. The automaton's size depends only on the rules.
    Empty input produces empty output.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = pa.array(
        [(rule.name, rule.verdict) for rule in rules for _ in rule.globs]
        + [(None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(urls.to_pylist()))

    host, path = extract_host_and_path("url")
    outcome = match_rules(F.concat("host", "path"))
    canonical = pages.withColumns({"host": host, "path": path})
    return canonical.withColumns(
        {"rule": outcome["rule"], "verdict": outcome["verdict"]}
    )


class GlobAutomaton:
    """A multi-pattern Shift-And matcher that packs all globs into a bit vector of 64-bit words.

    Each glob has a start bit and one bit per character it must consume. A star adds a self-loop on
    the preceding bit instead of a new bit. The transition for all globs on one character is
    ``state = (state << 1) & advance[character] | state & stay[character]``.
    """

    def __init__(self, globs: Sequence[str]):
        start_mask, end_positions, bit = 0, [], 1
        wildcard_masks = dict.fromkeys(["?", "*", "**"], 0)
        literal_masks = {"/": 0}
        for glob in globs:
            start_mask |= bit
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                if token not in ("*", "**"):
                    bit <<= 1
                if token in wildcard_masks:
                    wildcard_masks[token] |= bit
                else:
                    literal_masks[token[-1]] = literal_masks.get(token[-1], 0) | bit
            end_positions.append(bit.bit_length() - 1)
            bit <<= 1

        self._words = bit.bit_length() // 64 + 1
        self._ends = np.array(end_positions, np.int64)
        self._start, self._accept = self._rows(
            [start_mask, sum(1 << end for end in end_positions)]
        )
        # The transition tables have one row per literal and a final row for all other characters.
        alphabet = sorted(literal_masks)
        self._alphabet = np.array([*map(ord, alphabet), 2**32 - 1], np.uint32)
        symbols = [*alphabet, None]
        self._advance = self._rows(
            [
                literal_masks.get(c, 0) | wildcard_masks["?"] * (c != "/")
                for c in symbols
            ]
        )
        self._stay = self._rows(
            [wildcard_masks["**"] | wildcard_masks["*"] * (c != "/") for c in symbols]
        )

    def first_matches(self, texts: list[str]) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none matches."""
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self._words)
        matches = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self._accept
            )
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_idx)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
            glob_idx = np.where(
                bits != 0, np.searchsorted(self._ends, lowest_set_bit), len(self._ends)
            )
            matches[start : start + batch_size] = glob_idx
        return matches

    def _final_states(self, texts: list[str]) -> np.ndarray:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        alphabet_idx = np.searchsorted(self._alphabet, code_points)
        symbol_ids = np.where(
            self._alphabet[alphabet_idx] == code_points, alphabet_idx, -1
        )
        lengths = np.array([len(text) for text in texts])
        # Sort by descending length so that the texts with characters left always form a prefix.
        order = np.argsort(-lengths)
        offsets = lengths_to_offsets(lengths)[order]
        states = np.tile(self._start, (len(texts), 1))
        for pos, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(max(lengths)))
        ):
            state = states[:num_active]
            symbol = symbol_ids[offsets[:num_active] + pos]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:num_active] = (
                shifted & self._advance[symbol] | state & self._stay[symbol]
            )
        return states[np.argsort(order)]

    def _rows(self, masks: list[int]) -> np.ndarray:
        packed = b"".join(mask.to_bytes(8 * self._words, "little") for mask in masks)
        return np.frombuffer(packed, "<u8").reshape(len(masks), self._words)
