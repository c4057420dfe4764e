"""Naive row-at-a-time reference implementations used to verify the Spark jobs."""

import html
import json
import string
import unicodedata
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import regex


def read_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


class TextRules:
    def __init__(self, tables_dir: str):
        self.lexicon = {
            row["word"]: row for row in read_rows(tables_dir, "word_lexicon")
        }
        rewrites = read_rows(tables_dir, "text_rewrites")
        self.contractions, self.emoji = (
            {
                row["form"]: row["replacement"]
                for row in rewrites
                if row["kind"] == kind and row["form"]
            }
            for kind in ("contraction", "emoji")
        )

    def clean(self, body: str) -> str:
        text = regex.sub(
            r"[\p{L}\d]+(?:['’][\p{L}\d]+)*",
            lambda match: self.contractions.get(match[0].replace("’", "'"), match[0]),
            html.unescape(body).lower(),
        )
        text = regex.sub(
            r"<[^\n]*?>", "", regex.sub(r"(http|www)[^\s\x1c-\x1f]+", "", text)
        )
        text = regex.sub(
            r":[a-z_]+:",
            lambda match: " ".join(match[0].strip(":").split("_")),
            self._name_emoji(text),
        )
        spaced = "".join(
            " " if c in string.punctuation and c not in "!?/#" else c for c in text
        )
        return " ".join(
            w
            for w in spaced.split()
            if not self._get(w, "is_stopword") or self._get(w, "is_negation")
        )

    def label(self, cleaned: str, full: bool = True) -> float:
        tokens = [
            None,
            None,
            *(self._tokens(cleaned) if full else cleaned.split()),
            None,
        ]
        scores = []
        for second_prev_token, prev_token, token, next_token in zip(
            tokens, tokens[1:], tokens[2:], tokens[3:]
        ):
            if self._get(token, "polarity_milli") is None:
                continue
            polarity = Fraction(self._get(token, "polarity_milli"), 1000)
            negation_window = {prev_token}
            if full and self._get(prev_token, "intensity_pct") is not None:
                polarity *= Fraction(self._get(prev_token, "intensity_pct"), 100)
                negation_window.add(second_prev_token)
            if negation_window & {"no", "nor", "not", "never"}:
                polarity /= -2
            scores.append(
                polarity * Fraction(5, 4) if full and next_token == "!" else polarity
            )
        return (
            float((max(-1, min(1, sum(scores) / len(scores))) + 1) / 2)
            if scores
            else 0.5
        )

    def nouns(self, cleaned: str) -> str:
        def is_noun(token: str) -> bool:
            if (tag := self._get(token, "pos_tag")) is not None:
                return tag[:2] == "NN"
            return any(map(str.isalpha, token)) and not token.endswith(
                ("ly", "ing", "ed", "ble", "ous", "ful")
            )

        return ", ".join(filter(is_noun, self._tokens(cleaned)))

    def _get(self, word: str | None, column: str) -> object:
        return self.lexicon.get(word, {}).get(column)

    def _name_emoji(self, text: str) -> str:
        result = ""
        while text:
            form = max(filter(text.startswith, self.emoji), key=len, default="")
            result += f" {self.emoji[form]} " if form else text[0]
            text = text[len(form) or 1 :]
        return result

    @staticmethod
    def _tokens(cleaned: str) -> list[str]:
        return "".join(f" {c} " if c in "!?/#" else c for c in cleaned).split()


def canonical(keyword: str) -> str:
    decomposed = unicodedata.normalize("NFKD", keyword)
    return "".join(
        c for c in decomposed if c.isascii() and (c.isalnum() or c == "_")
    ).lower()


def keywords(nouns: str | None) -> list[str]:
    return [noun.strip().lower() for noun in regex.findall("[^,]+", nouns or "")]


def percent(part: int, total: int) -> float | None:
    return float(round(Fraction(100 * part, total), 2)) if total else None


def running_counts(comments: list[tuple[int, str | None, float]]) -> list[tuple]:
    """Return the running counts after each keyword mention, given (seq, nouns, probability) tuples."""
    positive = Counter()
    total = Counter()
    snapshots = []
    for seq, nouns, probability in sorted(comments):
        for pos, keyword in enumerate(keywords(nouns)):
            positive[keyword] += probability >= 0.5
            total[keyword] += 1
            counts = positive[keyword], total[keyword]
            snapshots.append((seq, pos, keyword, *counts, percent(*counts)))
    return snapshots


def is_example(row: dict) -> bool:
    return (
        bool(row["cleaned"])
        and row["sentiment"] is not None
        and 0 <= row["sentiment"] <= 1
    )


def current_rows(changelog: list[dict]) -> list[dict]:
    return list(
        {
            row["id"]: row for row in sorted(changelog, key=lambda row: row["seq"])
        }.values()
    )


def decode_line(line: str) -> tuple:
    """Parse a JSON line and return its status followed by the seven comment fields."""
    fields = _parse_json_object(line)
    if fields is None:
        return ("bad_json" if line.strip(" \t") else "blank", *[None] * 7)
    strings = {name: value for name, value in fields.items() if isinstance(value, str)}
    created_utc = _parse_integer(fields.get("created_utc"))
    if "id" not in strings or created_utc is None:
        return ("bad_time" if "id" in strings else "bad_id", *[None] * 7)
    raw_flag = fields.get("controversiality")
    flag = (
        True
        if raw_flag in (1, "1", "true")
        else False if raw_flag in (0, "0", "false") else None
    )
    score = _parse_integer(fields.get("score"))
    return (
        "ok",
        strings["id"],
        strings.get("author"),
        created_utc,
        strings.get("body"),
        score,
        strings.get("subreddit"),
        flag,
    )


def _parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_integer(value: object) -> int | None:
    if isinstance(value, str) and regex.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        value = Decimal(value)
    return (
        int(value)
        if isinstance(value, Decimal) and -(2**63) <= int(value) < 2**63
        else None
    )


class Network:
    """Reference WordPiece tokenizer and bidirectional GRU, run one text and one time step at a time."""

    def __init__(self, tables_dir: str, slot: str = "best"):
        self.pieces = {
            row["piece"]: row["piece_index"]
            for row in read_rows(tables_dir, "subword_vocab")
        }
        [checkpoint] = (
            row
            for row in read_rows(tables_dir, "model_checkpoints")
            if row["slot"] == slot
        )
        self.weights = {
            name: np.array(values)
            for name, values in checkpoint.items()
            if isinstance(values, list)
        }

    def encode(self, text: str) -> tuple[list[int], int]:
        cleaned = regex.sub(r"(?![\t\n\r])[\p{Cc}\p{Cf}\p{Co}\ufffd]", "", text)
        normalized = regex.sub(
            r"\p{Mn}", "", unicodedata.normalize("NFD", cleaned)
        ).lower()
        words = regex.sub(
            r"[\p{P}!-/:-@\[-`{-~㐀-䶿一-鿿]", r" \g<0> ", normalized
        ).split()
        subwords = [subword for word in words for subword in self._cut(word)]
        ids = [self.pieces[subword] for subword in ["[CLS]", *subwords[:62], "[SEP]"]]
        return ids + [0] * (64 - len(ids)), len(subwords)

    def probability(self, text: str) -> float:
        ids, weights = self.encode(text)[0], self.weights
        final_states = np.concatenate(
            [self._last_state("fwd", ids), self._last_state("bwd", ids[::-1])]
        )
        hidden = np.maximum(0, weights["head_w"] @ final_states + weights["head_b"])
        return float(_sigmoid(weights["out_w"] @ hidden + weights["out_b"])[0])

    def _cut(self, word: str) -> list[str]:
        subwords, remaining = [], word
        while remaining:
            prefix = "##" if subwords else ""
            length = next(
                (
                    n
                    for n in range(len(remaining), 0, -1)
                    if prefix + remaining[:n] in self.pieces
                ),
                0,
            )
            if not length or len(word) > 100:
                return ["[UNK]"]
            subwords.append(prefix + remaining[:length])
            remaining = remaining[length:]
        return subwords

    def _last_state(self, direction: str, ids: list[int]) -> np.ndarray:
        names = ("w_in", "b_in", "w_state", "b_state")
        w_in, b_in, w_state, b_state = (
            self.weights[f"{direction}_{name}"] for name in names
        )
        state = np.zeros(128)
        for token_id in ids:
            input_proj = (w_in @ self.weights["embedding"][token_id] + b_in).reshape(
                3, -1
            )
            state_proj = (w_state @ state + b_state).reshape(3, -1)
            reset_gate, update_gate = _sigmoid(input_proj[:2] + state_proj[:2])
            state = (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * state_proj[2]
            ) + update_gate * state
        return state


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def cross_entropy(probabilities: object, labels: object) -> float:
    p = np.asarray(probabilities)
    y = np.asarray(labels)
    return float(np.mean(-y * np.log(p) - (1 - y) * np.log(1 - p)))
