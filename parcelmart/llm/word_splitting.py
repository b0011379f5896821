"""Normalize and pre-tokenize text exactly as specified by a tokenizer file."""

from __future__ import annotations

import regex
from tokenizers import Tokenizer

# Byte-level tokenizers map visible bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class WordSplitter:
    """Split text into words. `tokenizers` is the reference, because a vocabulary depends on its Unicode tables.

    The library's pre-tokenizer is slow, so a regex fast path is used when the config is just a pattern match followed
    by byte-level encoding. It applies only to printable text, whose character classes agree across Unicode versions.
    """

    def __init__(self, tokenizer: Tokenizer, pre_tokenizer_config: dict) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._pattern = None
        match pre_tokenizer_config.get("pretokenizers"):
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                compiled = regex.compile(pattern)
                self._pattern = (
                    None if compiled.groups or compiled.fullmatch("") else compiled
                )

    def words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        if self._pattern is None or not normalized.isprintable():
            return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]
        words = self._pattern.findall(normalized)
        if normalized.isascii() and " " not in normalized:
            return words
        return [
            word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            for word in words
        ]
