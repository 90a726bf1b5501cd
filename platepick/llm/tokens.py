"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

The tokenizers meant here split a text at white space before anything else, so
the ids of a text are the ids of its white-space-separated pieces in order.
Words repeat a lot; each worker therefore remembers the ids of the pieces it
met and calls the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

ID = np.dtype("<u4")
#: A word of Latin letters, and the marks it may end in. An apostrophe isn't among
#: them, as it starts the contractions that are tokens of their own.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!\"#$%&()*+,./:;<=>?@\[\]^_`{|}~-]*)")
#: The character that byte-level vocabularies write for each byte: itself if it can be
#: seen, else the next free one from 256 on.
SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: b if b in SEEN else 256 + sum(x not in SEEN for x in range(b)) for b in range(256)}


def default_tokenizer_path() -> str:
    """The white-space-splitting BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class PieceIds(dict):
    """Ids (little-endian 32-bit) by piece, filled on demand, in two generations.

    When the younger generation reaches ``limit`` pieces it becomes the older
    one, so memory stays bounded and frequent pieces stay known. Words of Latin
    letters go to the tokenizer's model directly, in lower case, if that gives
    the same ids as the whole tokenizer does.
    """

    def __init__(self, tokenizer_path: str, limit: int = 250_000) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}
        self.limit = limit
        self.direct = all(self.by_model(w) == self.by_tokenizer(w) for w in ("Word", "straßen", "ÉTÉÇ", "Niño"))

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            text = piece.decode("utf-8", "replace")
            parts = WORD.fullmatch(text) if self.direct else None
            if parts is None:
                ids = self.by_tokenizer(text)
            elif parts[2]:
                ids = self[parts[1].lower().encode()] + self[parts[2].encode()]
            elif text.islower():
                ids = self.by_model(text)
            else:
                ids = self[text.lower().encode()]
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def by_tokenizer(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def by_model(self, word: str) -> bytes:
        letters = word.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return np.array([token.id for token in self.model.tokenize(letters)], ID).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole UTF-8 text as little-endian unsigned 32-bit integers; none for null."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


@lru_cache(maxsize=1)
def piece_ids(tokenizer_path: str, limit: int = 250_000) -> PieceIds:
    """The worker's own memory of pieces, kept between its tasks."""
    return PieceIds(tokenizer_path, limit)


def vocabulary_size(tokenizer_path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path).get_vocab_size()
