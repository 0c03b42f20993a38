"""Pre-tokenization: splitting text into the segments within which BPE merges are applied."""

import json
import re
from collections.abc import Callable

from tokenizers import Tokenizer

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the remaining bytes, in
# order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)
_SYMBOL_BYTES = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# The fast path only supports characters that all Unicode versions and regex engines classify,
# lowercase and normalise identically: common Latin and Cyrillic letters, common punctuation, kana,
# and the first CJK and Hangul blocks. This pattern matches any other character.
_FAST_PATH_UNSUPPORTED = re.compile(
    r"[^\t\n\r\x20-\x7e\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u0400-\u045f\u2010-\u2027\u20ac"
    r"\u3001\u3002\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff1f]"
)

# Both configs below always split between an ASCII letter and a space, regardless of context.
_NEXT_SPLIT_POINT = re.compile(r"[A-Za-z](?= )|\Z")
_LAST_SPLIT_POINT = re.compile(r"(?s:.*[A-Za-z](?= ))?")
# The overhead of one library call is roughly the cost of processing this many characters.
_MIN_SEGMENT_LENGTH = 16

# Two common [normaliser, pre-tokenizer] configs as they appear in a tokenizer file, each with a
# Python regex that is equivalent on text supported by the fast path.
_BYTE_LEVEL_CONFIG = [
    None,
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
]
_BYTE_LEVEL_PATTERN = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)++|\s+(?!\S)|\s+"
)
_LOWERCASE_WORDS_CONFIG = [
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ],
    },
]
_LOWERCASE_WORDS_PATTERN = re.compile(
    r"[^\W\d_]+|'(?:[stmd]|re|ve|ll)|\d|(?:[^\s\w]|_)++"
)


def symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_BYTES).encode("latin-1")


class PreTokenizer:
    """Normalises and splits text according to a byte-level tokenizer file.

    The rules depend on the Unicode tables of the tokenizers library, so it applies them by default.
    For common configs and supported characters, a regex fast path produces the same pre-tokens
    about 10x faster. Only the segment around an unsupported character, such as an emoji, then falls
    back to the library.
    """

    def __init__(self, spec: dict) -> None:
        config = [spec["normalizer"], spec["pre_tokenizer"]]
        if '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError("only byte-level tokenizers are supported")
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in spec["added_tokens"] for option in options):
            raise ValueError(f"added tokens may use none of {options}")

        added = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile(f"({'|'.join(map(re.escape, added)) or '(?!)'})")
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._quickly = _select_fast_path(config)

    def __call__(self, text: str) -> list[str]:
        """Split a full text into pre-tokens, keeping each added token as a single pre-token."""
        first, *rest = self._added.split(text)
        pre_tokens = self._cut(first)
        for added_token, segment in zip(rest[::2], rest[1::2]):
            pre_tokens += [added_token, *self._cut(segment)]
        return pre_tokens

    def _cut(self, text: str) -> list[str]:
        if not self._quickly:
            return self._by_library(text)
        pre_tokens, pos = [], 0
        while unsupported := _FAST_PATH_UNSUPPORTED.search(text, pos):
            start = _LAST_SPLIT_POINT.match(text, pos, unsupported.start()).end()
            end = _NEXT_SPLIT_POINT.search(
                text, max(unsupported.end(), start + _MIN_SEGMENT_LENGTH)
            ).end()
            pre_tokens += self._quickly(text[pos:start]) + self._by_library(
                text[start:end]
            )
            pos = end
        tail_tokens = self._quickly(text[pos:])
        return pre_tokens + tail_tokens if pos else tail_tokens

    def _by_library(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        splits = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [symbols_to_bytes(symbols).decode() for symbols, _ in splits]


def _select_fast_path(config: list) -> Callable[[str], list[str]] | None:
    def drop_trim_offsets(step: dict) -> dict:
        return {key: value for key, value in step.items() if key != "trim_offsets"}

    config = json.loads(json.dumps(config), object_hook=drop_trim_offsets)
    if config == _BYTE_LEVEL_CONFIG:
        return _BYTE_LEVEL_PATTERN.findall
    if config == _LOWERCASE_WORDS_CONFIG:
        return lambda text: _LOWERCASE_WORDS_PATTERN.findall(text.lower())
    return None


class PreTokenCache(dict):
    """Two-generation cache that memoizes a function for up to ``2 * capacity`` short pre-tokens.

    When the current generation is full, it replaces the previous one and a new one is started.
    Entries in the previous generation are promoted on access.
    """

    _MAX_LENGTH = 64

    def __init__(
        self, compute: Callable[[str], object], capacity: int = 300_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._aside = {}

    def __missing__(self, pre_token: str):
        value = self._aside.get(pre_token) or self._compute(pre_token)
        if len(self) >= self._capacity:
            self._aside = dict(self)
            self.clear()
        if len(pre_token) <= self._MAX_LENGTH:
            self[pre_token] = value
        return value
