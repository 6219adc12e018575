"""Token ids of vocabularies whose tokens mark the ends of words."""

from __future__ import annotations

import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

# What stands alone between letters; a word's end is marked by a NUL, which no ordinary text holds.
_APART = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[0-9]|[!-/:-@\[-`{-~]+")
_UNUSUAL = re.compile("[^\t\n\r -~À-ÖØ-öø-ÿ]")


class WordEndTokenizer:
    """Encodes as ``tokenizers`` does with a byte-pair vocabulary with word ends, several times faster.

    Lines of ASCII and Latin-1 letters are cut into words here and merged by
    ``tiktoken``, to which each vocabulary entry with a word end is given
    with a closing NUL; all other lines go to ``tokenizers`` itself.
    """

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        unicode_of = {bytes([b]): c for b, c in enumerate(byte_letters())}
        byte_of = {c: b for b, c in unicode_of.items()}
        suffix, ranks = self.whole.model.end_of_word_suffix, {}
        for token, rank in self.whole.get_vocab(with_added_tokens=False).items():
            ends = token.endswith(suffix)
            letters = token[:-len(suffix)] if ends else token
            ranks[b"".join(byte_of[c] for c in letters) + b"\0" * ends] = rank
        self.merged = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens."""
        if _UNUSUAL.search(text) or "<|" in text:
            lines = text.split("\n")
            found = [self._usual(line) if not _UNUSUAL.search(line) and "<|" not in line
                     else self.whole.encode(line, add_special_tokens=False).ids for line in lines]
            return np.array([i for line in found for i in line], np.uint32)
        return np.array(self._usual(text), np.uint32)

    def _usual(self, text: str) -> list[int]:
        marked = _APART.sub("\0\\g<0>\0", text.lower())
        for space in " \n\r\t":
            marked = marked.replace(space, "\0")
        return self.merged.encode_ordinary(marked + "\0")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    low = [level.pre_tokenize_str(chr(b))[0][0] for b in range(0x80)]
    # bytes from 0x80 on only occur within longer characters; read each off one that holds it
    found = dict(enumerate(low))
    for character in [*map(chr, range(0x80, 0x800)), *(chr(c << 12 | 0x800) for c in range(16)),
                      *(chr(c << 18 | 0x10000) for c in range(4)), chr(0x100000)]:
        if not 0xD800 <= ord(character) < 0xE000:
            for byte, letter in zip(character.encode(), level.pre_tokenize_str(character)[0][0], strict=True):
                found[byte] = letter
    spare = iter(sorted(set(pre_tokenizers.ByteLevel.alphabet()) - set(found.values())))
    return [found.get(b) or next(spare) for b in range(256)]
