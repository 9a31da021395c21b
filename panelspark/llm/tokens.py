"""Tokenizer files inside Spark's Python workers, with a cache of encoded words."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters and closing marks whose lower case, composition and splitting do not depend on context:
# all ASCII marks but the apostrophe, which can begin a token, and "<", which can begin a control token.
LETTERS = re.compile("[a-zß-öø-ÿ]+")
MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"
MOST_PARTS = 800_000
AT_ONCE = 20_000  # parts that the model gets together


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(2)
def load_tokenizer(path: str):
    """The tokenizer of a file, loaded once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordCache(dict):
    """Token ids by part of a word, as little-endian uint32.

    It is for tokenizers that drop white space, lower-case and mark the last token of a word.  White
    space separates tokens in them, so a text's ids are those of its words in a row.  Most words are
    letters and closing marks, which never share a token; each of these parts needs encoding once.
    Any other word is kept whole.  When the cache is full, it keeps what the latest texts hold.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__({"": b""})
        self.tokenizer = load_tokenizer(path)
        self.model = Tokenizer(self.tokenizer.model)  # without the steps that plain parts don't need
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError(f"{path} does not mark the last token of a word")
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.shown = np.arange(256, dtype="<u2")  # the character that stands for each byte
        self.shown[[b for b in range(256) if b not in printable]] = np.arange(256, 512 - len(printable))
        self.shown[32] = 32  # separates parts

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as binary values.  Each distinct word is looked up once."""
        texts = texts.fill_null("")
        for space in "\n\r\t":
            texts = pc.replace_substring(texts, space, " ")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        ids = pa.array(self._encoded(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(coded.indices)), b"")

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words without line breaks."""
        heads, plain, others = [], set(), set()
        for word, low in zip(words, "\n".join(words).lower().split("\n")):
            head = low.rstrip(MARKS)
            if head.isalpha() if head.isascii() else LETTERS.fullmatch(head):
                plain.add(head)
            else:
                head = word
                others.add(word)
            heads.append(head)
        tails = [word[len(head):] for word, head in zip(words, heads)]
        plain.update(tails)
        if len(self) > MOST_PARTS:
            kept = {part: self[part] for part in ("", *plain, *others) if part in self}
            self.clear()
            self.update(kept)
        self._learn_plain([part for part in plain if part not in self])
        others = [word for word in others if word not in self]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self[word] = np.array(found.ids, "<u4").tobytes()
        return [self[head] + self[tail] for head, tail in zip(heads, tails)]

    def _learn_plain(self, parts: list[str]) -> None:
        """Encode letters or marks; the model knows bytes by printable characters."""
        for at in range(0, len(parts), AT_ONCE):
            some = parts[at:at + AT_ONCE]
            text = self.shown[np.frombuffer(" ".join(some).encode(), np.uint8)].tobytes().decode("utf-16-le")
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            ids = ids.tobytes()
            self.update((part, ids[start:end]) for part, start, end in zip(some, [0, *ends[:-1]], ends, strict=True))


@lru_cache(1)
def word_cache(path: str) -> WordCache:
    """The process's cache for a tokenizer file, kept between tasks."""
    return WordCache(path)
