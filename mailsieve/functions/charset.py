"""Guessing the character encoding of text from its bytes.

Marks and valid UTF-8 settle most files. The rest is judged by statistics:
texts in double-byte encodings by how many of their characters are usual in the
language, others by how likely their pairs of neighbouring bytes are in words
of some language written in each encoding. The words are Spark's own stop
lists, and short samples for languages that it has none for.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.functions.decode import decode_mail_text

#: Single-byte encodings, most usual first; of equally likely ones the first is taken.
SINGLE_BYTE = ("iso-8859-1", "windows-1252", "iso-8859-2", "windows-1250", "windows-1251", "koi8-r", "iso-8859-5", "cp866", "iso-8859-9")
LISTED = ("danish", "finnish", "french", "german", "hungarian", "italian", "norwegian", "portuguese", "russian", "spanish", "swedish", "turkish")
#: Frequent words of further languages.
SAMPLES = {
    "polish": "w i na z się do nie że to jest o jak po co tak za od jego ale czy przez był może być tym są już także więc gdy tylko jeszcze był była było będzie które który która można między również wszystko dzień dobry proszę dziękuję pieniądze wiadomość",
    "czech": "a se v na je že o s z do i to k ve pro za by ale si po jako jsem tak jeho které který jsou však když může být při před již není byl byla bylo nebo také více let své dobrý den děkuji prosím peníze zpráva příští něco",
    "romanian": "şi în de la cu pe o un nu să că este din pentru mai care sau fi au am dar ce această fără după când până între sunt fost poate acest toate vă rog mulţumesc bună ziua bani mesaj aţi către însă",
}
#: Frequent Chinese characters, about two fifths of all text; traditional forms follow where they differ.
HANZI = set("的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可她里后小么心多天而能好都然没日于起还发成事只作当想看文无开手用主行方又如前所本见经头面公同三已老从动两长這來國個說們為時會著過學對裡後麼沒於還發當無開見經頭從動兩長")
_KANA = range(0x3041, 0x30FF)
_HANGUL = range(0xAC00, 0xD7A4)
#: Double-byte encodings with what is usual in their texts, and the least share of it among characters beyond ASCII.
DOUBLE_BYTE = (("shift_jis", _KANA, 0.3), ("euc_jp", _KANA, 0.3), ("gb18030", HANZI, 0.15), ("big5", HANZI, 0.15), ("euc_kr", _HANGUL, 0.8))
ASCII_WEIGHT = 0.1
GUESS = T.StructType().add("charset", "string").add("text", "string")


def _pairs(words: list[str], encoding: str) -> np.ndarray | None:
    """Log likelihood of each pair of bytes in running text; None if the encoding lacks letters of the words."""
    counts = np.zeros((256, 256))
    try:
        for weight, form in ((1.0, str.lower), (0.1, str.capitalize), (0.02, str.upper)):
            for word in words:
                code = f" {form(word)} ".encode(encoding)
                np.add.at(counts, (list(code[:-1]), list(code[1:])), weight)
    except UnicodeEncodeError:
        return None
    single = counts.sum(axis=0) / counts.sum()
    letters = [bytes([b]).decode(encoding, "replace") for b in range(256)]
    rare = np.array([1e-5 if c.isalpha() else 1e-6 if c.isprintable() or c in "\xa0\xad\n\r\t" else 1e-9 for c in letters])
    chance = np.maximum(single, rare)
    both = np.outer(chance, chance)
    lower, upper = (np.array([getattr(c, f"is{case}")() for c in letters]) for case in ("lower", "upper"))
    both[np.ix_(lower, upper)] *= 0.01
    latin = np.array([c.isalpha() and unicodedata.name(c).startswith("LATIN") for c in letters])
    other = np.array([c.isalpha() for c in letters]) & ~latin
    both[np.ix_(latin, other)] *= 0.001
    both[np.ix_(other, latin)] *= 0.001
    return np.log(0.7 * counts / counts.sum() + 0.3 * both).astype(np.float32)


class CharsetModel:
    """Likelihoods of byte pairs for every encoding and language that go together."""

    def __init__(self, words: dict[str, list[str]]):
        made = [(e, _pairs(w, e)) for e in SINGLE_BYTE for w in words.values() if any(ord(c) > 127 for c in "".join(w))]
        self.encodings = [e for e, table in made if table is not None]
        # One row for each pair of bytes, so that a text gathers whole rows.
        self.tables = np.stack([table.ravel() for _, table in made if table is not None], axis=1)
        self.blank = np.arange(256)
        self.blank[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")

    def guess(self, content: bytes) -> str:
        """The likeliest encoding of bytes beyond ASCII that are no valid UTF-8."""
        for encoding, usual, least in DOUBLE_BYTE:
            try:
                beyond = [c for c in content.decode(encoding) if c > "\x7f"]
            except UnicodeDecodeError:
                continue
            if sum(c in usual if usual is HANZI else ord(c) in usual for c in beyond) >= least * len(beyond):
                return encoding
        code = self.blank[np.frombuffer(content, np.uint8)]
        code = np.r_[ord(" "), code, ord(" ")]
        pairs, times = np.unique(code[:-1] * 256 + code[1:], return_counts=True)
        # Plain letters only help to tell the language; they look alike in all encodings.
        weight = np.where((pairs >> 7 & 1) | (pairs >> 15), 1.0, ASCII_WEIGHT) * times
        return self.encodings[int(np.argmax(weight @ self.tables[pairs]))]


@lru_cache
def _words(spark: SparkSession) -> dict[str, list[str]]:
    from pyspark.ml.feature import StopWordsRemover

    return {name: StopWordsRemover.loadDefaultStopWords(name) for name in LISTED} | {k: v.split() for k, v in SAMPLES.items()}


def _read(content: bytes, charset: str) -> str:
    return content.decode(charset, "ignore")


def guess_text(spark: SparkSession, content: Column) -> Column:
    """``struct<charset, text>`` of raw bytes, with text that is never null.

    Byte-order marks and valid UTF-8 are read as ``decode_mail_text`` reads
    them; only other bytes go through the model. Those that the guessed
    encoding does not know are dropped.
    """
    model = spark.sparkContext.broadcast(CharsetModel(_words(spark)))

    @F.pandas_udf(GUESS)
    def guess(contents: pd.Series) -> pd.DataFrame:
        names = [None if c is None else model.value.guess(c) for c in contents]
        return pd.DataFrame({"charset": names, "text": [None if n is None else _read(c, n) for c, n in zip(contents, names)]})

    plain = decode_mail_text(content)
    unclear = plain["encoding"] == "iso-8859-1"
    other = guess.asNondeterministic()(F.when(unclear, content))
    return F.when(unclear, other).otherwise(F.struct(plain["encoding"].alias("charset"), plain["text"].alias("text")))
