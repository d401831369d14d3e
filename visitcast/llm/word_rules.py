"""Text normalisation and pre-tokenization as configured in `tokenizer.json`, applied before BPE merges."""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from visitcast.llm.arrays import Ragged
from visitcast.llm.texts import Words, is_whitespace

# Default split pattern for a ByteLevel pre-tokenizer that does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Code points below the combining marks. They never combine with each other and are stable across Unicode versions.
_LATIN_CHARS = "".join(map(chr, range(0x300)))
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = f" It's a  TEST ,\tof 12 34 ( cuts ) .\n\n New\r\nline \xa0 é 's we'LL -- {_LATIN_CHARS} !\n/ end  "


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Visible bytes map to themselves, others to code points from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


class PreTokenizer:
    """Splits texts into chunks at safe word boundaries (`stretches`), and a text or chunk into words (`words`).

    The rules depend on the Unicode tables in `tokenizers`, so its normaliser and pre-tokenizer are the reference
    implementation. For Latin text they reduce to a translation table and a simple regex, which are much faster.
    Chunking and the Latin fast path are only enabled if they give the same words on a test string that covers
    every kind of spacing.
    """

    def __init__(self, description: dict) -> None:
        steps = {
            name: description.get(name) for name in ("normalizer", "pre_tokenizer")
        }
        tokenizer = Tokenizer.from_str(
            json.dumps(steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._to_bytes = {
            ord(symbol): byte for byte, symbol in enumerate(byte_alphabet())
        }

        self._beyond_latin = re.compile(f"[^\0-{_LATIN_CHARS[-1]}]")
        self._latin_table = [self._normalised(character) for character in _LATIN_CHARS]
        self._latin_pattern = _compile_for_charset(
            _get_split_pattern(steps["pre_tokenizer"]), "".join(self._latin_table)
        )
        if self._latin_pattern is None or self.words(
            _PROBE_TEXT
        ) != self._package_words(_PROBE_TEXT):
            self._beyond_latin = re.compile("")

        self.stretches = next(
            filter(
                self._cuts_safely, (Words.between_spaces, _split_with_leading_spaces)
            ),
            _keep_unsplit,
        )

    def words(self, text: str) -> list[str]:
        if self._beyond_latin.search(text):
            return self._package_words(text)
        return self._latin_pattern.findall(text.translate(self._latin_table))

    def as_bytes(self, token: str) -> bytes:
        """Decode a token from the byte-level alphabet to raw bytes."""
        return token.translate(self._to_bytes).encode("latin-1")

    def _normalised(self, text: str) -> str:
        return (
            text if self._normaliser is None else self._normaliser.normalize_str(text)
        )

    def _package_words(self, text: str) -> list[str]:
        return [
            self.as_bytes(word).decode()
            for word, _ in self._splitter.pre_tokenize_str(self._normalised(text))
        ]

    def _cuts_safely(self, split_func: Callable[[Ragged], Words]) -> bool:
        probe_text = f"{_PROBE_TEXT} \N{COMBINING ACUTE ACCENT}x \N{EM SPACE} y"
        chunks = split_func(Ragged.from_binary(pa.array([probe_text])))
        chunk_bytes = chunks.vocabulary.take(chunks.codes.values).to_pylist()
        return [
            word for chunk in chunk_bytes for word in self.words(chunk.decode())
        ] == self.words(probe_text)


def _get_split_pattern(config: dict) -> str:
    first_step = config["pretokenizers"][0] if config["type"] == "Sequence" else config
    return first_step.get("pattern", {}).get("Regex", _BYTE_LEVEL_PATTERN)


def _compile_for_charset(pattern: str, charset: str) -> re.Pattern | None:
    """Compile `pattern` with each character class expanded over `charset`. Return None if compilation fails."""

    def expand_char_class(match: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(match[0], charset)))}]"

    try:
        return re.compile(
            re.sub(
                r"\[(?:\\.|[^\\\]])+\]|\\p\{\w+\}|\\[sS]", expand_char_class, pattern
            )
        )
    except (re.error, regex.error):
        return None


def _split_with_leading_spaces(texts: Ragged) -> Words:
    """Split into chunks starting at the last space before a word, for vocabularies that preserve whitespace."""
    next_bytes = texts.values[1:]
    split_mask = (
        (texts.values[:-1] == 0x20)
        & ~is_whitespace(next_bytes)
        & ~np.isin(next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES)
    )
    return Words.of(texts, np.ones(len(texts.values), bool), np.flatnonzero(split_mask))


def _keep_unsplit(texts: Ragged) -> Words:
    return Words.of(texts, np.ones(len(texts.values), bool))
