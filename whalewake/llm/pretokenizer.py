"""Pre-tokenize text into special tokens and normalized words for a BPE model."""

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from tokenizers import Tokenizer

# The word regex built into the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\u021f]")


@dataclass(frozen=True)
class Pretokenizer:
    """Normalizes and splits text according to a ``tokenizer.json`` spec.

    Python's built-in Unicode functions are several times faster than the ``tokenizers`` package,
    but the two use different Unicode versions. In the rare cases where results could differ, this
    falls back to that package's normalizer and pre-tokenizer, loaded without a vocabulary.
    """

    special_pattern: str
    word_pattern: str
    normalizers: Sequence[str]
    modelless_spec: str

    @staticmethod
    def settings(spec: dict, special_tokens: Sequence[str]) -> dict:
        """Return constructor kwargs as plain data. Raise ``ValueError`` for unsupported steps."""
        pattern = _word_pattern(_steps(spec["pre_tokenizer"], "pretokenizers"))
        steps = _steps(spec["normalizer"], "normalizers")
        if not re.search(r"\s", "".join(re.findall(pattern, "a \t\n1  ! a"))):
            steps = [step for step in steps if step != _COLLAPSE_SPACES]
        normalizers = [step["type"] for step in steps]
        unsupported_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if steps else []),
        )
        if {*normalizers} - {"NFC", "Lowercase"} or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        ):
            raise ValueError(
                "only NFC, lower-casing and verbatim special tokens are supported"
            )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        return {
            "special_pattern": f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})",
            "word_pattern": pattern,
            "normalizers": normalizers,
            "modelless_spec": json.dumps(spec | empty_model),
        }

    def split(self, text: str) -> Iterator[tuple[list[str], str | None]]:
        """Split on special tokens, pairing each segment's words with the next token or ``None``."""
        parts = re.split(self.special_pattern, text)
        return zip(map(self._words, parts[::2]), [*parts[1::2], None], strict=True)

    def _words(self, text: str) -> list[str]:
        if any(map(_is_unicode_version_sensitive, set(_BEYOND_LATIN.findall(text)))):
            tokenizer = self._modelless_tokenizer
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            words = tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in words]
        for step in self.normalizers:
            if step == "NFC":
                text = unicodedata.normalize("NFC", text)
            else:
                # Match tokenizers, which lowercases per character and never produces a final sigma.
                text = text.replace("Σ", "σ").lower()
        return re.findall(self.word_pattern, text)

    @cached_property
    def _modelless_tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.modelless_spec)


def _is_unicode_version_sensitive(character: str) -> bool:
    """Return whether libraries may disagree on a character's category, case or composition.

    This applies to characters added after Unicode 3.2 (except symbols and punctuation) and to the
    four ASCII separators, which only Python treats as whitespace.
    """
    is_recent = (
        unicodedata.ucd_3_2_0.category(character) == "Cn" or character > "\uffff"
    )
    return character < " " or (
        is_recent and unicodedata.category(character)[0] not in "SP"
    )


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _word_pattern(steps: list[dict]) -> str:
    """Build an ``re``-compatible word regex, expanding Unicode categories into explicit ranges."""
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": regex},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            pattern = regex
        case _:
            raise ValueError(
                "only byte-level pre-tokenizers with one word pattern are supported"
            )
    bracketed = re.sub(
        r"\[[^]]*]|(\\p\{\w+})", lambda m: f"[{m[1]}]" if m[1] else m[0], pattern
    )
    return re.sub(r"\\p\{(\w+)}", lambda m: _category_ranges(m[1]), bracketed)


def _category_ranges(category: str) -> str:
    """Return regex ranges covering a Unicode general category in the Basic Multilingual Plane."""
    chars = map(chr, range(0x10000))
    runs = groupby(
        chars, lambda character: unicodedata.category(character).startswith(category)
    )
    matching_runs = ("".join(run) for in_category, run in runs if in_category)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in matching_runs)
