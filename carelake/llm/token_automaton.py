"""BPE encoding with a deterministic automaton over tokens, compiled from the merges.

The automaton reads token labels. It accepts exactly the token sequences that merging produces, so a word has one
accepted path, found from left to right without merging anything. It starts with one state and an arc for every
byte symbol. Each merge ``(a, b)`` then adds one gadget, in rank order:

* an arc ``ab`` runs wherever an arc ``a`` is followed by an arc ``b``, and leads where ``b`` leads at that time;
* the state after ``a`` is split: its new version has no arc ``b`` any more, as that pair is now always merged.

The arcs cut by one gadget are ``b`` and every later token that begins with ``b``. Labels are numbered in the order
of a walk over "begins with", latest token first, so these arcs are one range of numbers and a state is a short
sorted table of ranges. Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from carelake.llm.tokenizer_files import Vocabulary, byte_letters, parse_vocabulary, read_tokenizer, tokenizer_path

#: Characters beyond these are cut and normalised by the vocabulary's own rules: which of them are letters depends on
#: the version of Unicode.
FAMILIAR = "\u024f"


def _familiar(kind: str) -> str:
    """Familiar characters of a kind in lower case, as a set for Python's own patterns, which are the faster ones."""
    characters = sorted({c for k in range(ord(FAMILIAR) + 1) for c in chr(k).lower()})
    return "".join(f"\\u{ord(c):04x}" for c in characters if regex.match(kind, c))


LETTERS, DIGITS, BLANKS = map(_familiar, (r"\p{L}", r"\p{N}", r"\s"))
#: How the vocabulary cuts familiar lower-case text into words that are encoded on their own.
WORDS = re.compile(f"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{DIGITS}]|[^{BLANKS}{LETTERS}{DIGITS}]+")
#: Control characters that Python's ``split`` takes for white space and the vocabulary does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACES = regex.compile(r"[^\S\x1c-\x1f]+")
#: Words remembered by a task; beyond it only the half that was met most often stays.
REMEMBERED = 300_000
#: Stretches with unfamiliar characters or special strings whose words a task remembers.
CUTS = 50_000
#: Characters of text encoded at a time.
AT_A_TIME = 500_000
BLANK = pa.scalar(" ", pa.large_string())
#: Longer words, in bytes, are encoded one by one and not remembered.
SHORT = 64


class TokenAutomaton:
    """States and arcs compiled from merges; ``encode`` follows them over one pre-split word."""

    def __init__(self, vocabulary: Vocabulary):
        self.end = vocabulary.word_end
        self.letters = byte_letters()
        base = [*self.letters, *([x + self.end for x in self.letters] if self.end else [])]
        self._number_labels(base, vocabulary.merges)
        self._add_gadgets(base, vocabulary.merges)
        self.labels = {self.number[label]: label for label in self.state_after}
        self.id_of = np.zeros(len(self.number), "<u4")
        self.id_of[list(self.labels)] = [vocabulary.ids[label] for label in self.labels.values()]
        self.states = {self.number[label]: state for label, state in self.state_after.items()}
        self.tables: dict[int, array] = {}
        #: Letters lead from node to node. A node's arcs stand under "" and, at the end of a word, under " ".
        self.spelling: dict = {}
        for number, label in self.labels.items():
            ends = bool(self.end) and label.endswith(self.end)
            node = self.spelling
            for letter in label[: len(label) - len(self.end)] if ends else label:
                node = node.setdefault(letter, {})
            node[" " if ends or not self.end else ""] = number
            if not self.end:
                node[""] = number
        del self.number, self.families, self.state_after  # only compiling needs them
        self._write_tables()
        del self.split_from, self.cut  # every state has its table now

    def _number_labels(self, base: list[str], merges: list[tuple[str, str]]) -> None:
        """Number labels so that a label and the later ones that begin with it are consecutive, latest first."""
        longer = defaultdict(list)
        for time, (a, b) in enumerate(merges):
            longer[a].append((time, a + b))
        self.number: dict[str, int] = {}
        #: Per label, the times of the tokens made from it, falling, and where the numbers of each one's family end.
        self.families: dict[str, tuple[list[int], list[int]]] = {label: ([], []) for label in base}
        self.families |= {a + b: ([], []) for a, b in merges}
        todo = [("", label, 0) for label in reversed(base)]
        while todo:
            parent, label, time = todo.pop()
            if label:
                self.number[label] = len(self.number)
                if parent:
                    todo.append((parent, "", time))
                todo += [(label, child, made) for made, child in longer[label]]
            else:
                times, ends = self.families[parent]
                times.append(-time)
                ends.append(len(self.number))

    def _add_gadgets(self, base: list[str], merges: list[tuple[str, str]]) -> None:
        #: A state is a version: the version it was split from and the range of arcs that this split cut.
        self.split_from, self.cut = array("i", [-1]), [(0, 0)]
        self.state_after = dict.fromkeys(base, 0)
        for time, (a, b) in enumerate(merges):
            before = self.state_after.get(a)
            if before is None or b not in self.state_after or not self._leads(before, self.number[b]):
                continue  # no path spells this pair, so the merge never happens
            self.state_after[a + b] = self.state_after[b]
            times, ends = self.families[b]
            later = bisect_right(times, -time)
            first = self.number[b]
            self.split_from.append(before)
            self.cut.append((first, ends[later - 1] if later else first + 1))
            self.state_after[a] = len(self.cut) - 1

    def _leads(self, state: int, number: int) -> bool:
        while state > 0:
            first, end = self.cut[state]
            if first <= number < end:
                return False
            state = self.split_from[state]
        return True

    def _table(self, state: int) -> array:
        """Borders of the cut ranges of a state: an arc is cut if an odd number of borders lie at or below it."""
        found = self.tables.get(state)
        if found is None:
            ranges, at = [], state
            while at > 0:
                ranges.append(self.cut[at])
                at = self.split_from[at]
            found = array("I")
            for first, end in sorted(ranges):
                if found and first <= found[-1]:
                    found[-1] = max(found[-1], end)
                else:
                    found.extend((first, end))
            self.tables[state] = found
        return found

    def _arcs(self, text: str, at: int) -> list[tuple[int, int]]:
        """Arcs whose labels match ``text`` from a place on, as (end, number), shortest first."""
        found, node, last = [], self.spelling, len(text) - 1
        for k in range(at, last + 1):
            node = node.get(text[k])
            if node is None:
                break
            number = node.get("" if k < last else " ")
            if number is not None:
                found.append((k + 1, number))
        return found

    def encode(self, word: str) -> list[int]:
        """Numbers of the labels on the one accepted path that spells ``word``.

        Long arcs are tried first. A place is reached in one way only, so one that leads nowhere is never tried again.
        """
        text = "".join([self.letters[b] for b in word.encode("utf-8")])
        at, n, table, dead = 0, len(text), (), set()
        path: list[tuple] = []
        arcs = self._arcs(text, 0)
        while at < n:
            while arcs:
                end, number = arcs.pop()
                if end not in dead and not (table and bisect_right(table, number) & 1):
                    path.append((number, at, arcs, table))
                    at = end
                    if at < n:
                        table = self.tables[self.states[number]]
                        arcs = self._arcs(text, at)
                    break
            else:
                dead.add(at)
                _, at, arcs, table = path.pop()
        return [step[0] for step in path]

    def _write_tables(self) -> None:
        """The same automaton as flat arrays, which many words can follow at once."""
        nodes, children = [self.spelling], [[]]
        for at, node in enumerate(nodes):
            for letter, child in node.items():
                if letter not in ("", " "):
                    children[at].append((self.letters.index(letter), len(nodes)))
                    nodes.append(child)
                    children.append([])
        #: Most nodes have one child at most, kept with its letter. Those with more have a row of their own, and all others
        #: share the first one, which is empty.
        self.lone_letter, self.lone_child = np.full(len(nodes), -1, np.int16), np.zeros(len(nodes), np.int32)
        for at, found in enumerate(children):
            if len(found) == 1:
                self.lone_letter[at], self.lone_child[at] = found[0]
        inner = [at for at, found in enumerate(children) if len(found) > 1]
        self.row = np.zeros(len(nodes), np.int32)
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.zeros((len(inner) + 1, 256), np.int32)
        for at in inner:
            letters, found = zip(*children[at], strict=True)
            self.next[self.row[at], letters] = found
        #: Numbers of the arcs that end in each node, inside a word and at its end.
        self.arcs = np.array([[node.get(place, -1) for node in nodes] for place in ("", " ")], np.int32)
        versions = sorted(set(self.states.values()))
        place = {version: k for k, version in enumerate(versions)}
        self.state_of = np.array([place[self.states[number]] if number in self.states else 0 for number in range(max(self.states) + 1)], np.int64)
        tables = [np.array(self._table(version), np.int64) for version in versions]
        self.starts = np.cumsum([0, *map(len, tables)])
        #: Borders of all states in one sorted list, each with its state in front; small numbers are found faster.
        self.shift = int(max(self.states) + 1).bit_length()
        small = len(tables) << self.shift <= 1 << 32
        self.borders = np.concatenate([(k << self.shift) + table for k, table in enumerate(tables)]).astype(np.uint32 if small else np.int64)

    def _follow(self, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place in each word, the last arc of the one accepted path to it, and where that arc starts.

        ``letters`` holds a word's bytes in each row. A path is never taken back: all arcs from a place are followed
        letter by letter, and an accepted path to a place is the only one.
        """
        arcs = np.full((len(letters), letters.shape[1] + 1), -1, np.int32)
        starts = np.zeros(arcs.shape, np.uint8)
        for start in range(letters.shape[1]):
            rows = np.flatnonzero((lengths > start) & ((arcs[:, start] >= 0) | (start == 0)))
            states, nodes, at = self.state_of[arcs[rows, start]] if start else None, np.zeros(len(rows), np.int32), start
            while len(rows):
                read = letters[rows, at]
                nodes = np.where(self.lone_letter[nodes] == read, self.lone_child[nodes], self.next[self.row[nodes], read])
                at += 1
                left = lengths[rows] - at
                numbers = self.arcs[(left == 0).astype(np.int8), nodes]
                hits = np.flatnonzero((numbers >= 0) & (nodes > 0))
                if start:
                    state = states[hits]
                    sought = ((state << self.shift) + numbers[hits]).astype(self.borders.dtype)
                    below = np.searchsorted(self.borders, sought, side="right") - self.starts[state]
                    hits = hits[below & 1 == 0]
                arcs[rows[hits], at], starts[rows[hits], at] = numbers[hits], start
                on = np.flatnonzero((nodes > 0) & (left > 0))
                rows, nodes = rows[on], nodes[on]
                states = states[on] if start else None
        return arcs, starts

    @staticmethod
    def _paths(arcs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arcs on each word's path, one word after the other, and their number per word."""
        rows, found = np.flatnonzero(lengths), []
        at = lengths[rows]
        while len(rows):
            found.append((rows, arcs[rows, at]))
            at = starts[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        words, numbers = (np.concatenate(parts) for parts in zip(*reversed(found), strict=True))
        return numbers[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))

    def spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one word after the other, and their number per word. Short words are encoded together."""
        data = [word.encode("utf-8") for word in words]
        lengths = np.array([len(d) if len(d) <= SHORT else 0 for d in data])
        width = int(lengths.max())
        numbers, counts = np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        if width:
            letters = np.frombuffer(b"".join([d.ljust(width, b"\0") if len(d) <= SHORT else bytes(width) for d in data]), np.uint8).reshape(-1, width)
            numbers, counts = self._paths(*self._follow(letters, lengths), lengths)
        if long := np.flatnonzero(lengths == 0).tolist():
            paths = [self.encode(words[k]) for k in long]
            before = np.repeat(np.cumsum(counts)[long], [len(path) for path in paths])
            numbers = np.insert(numbers, before, list(chain.from_iterable(paths)))
            counts[long] = [len(path) for path in paths]
        return self.id_of[numbers], counts


def without_merges(vocabulary: str) -> str:
    """A vocabulary file's rules and special strings. Beside a compiled automaton, an encoder needs no more of it."""
    spec = json.loads(vocabulary)
    spec["model"] |= {"vocab": {}, "merges": []}
    return json.dumps(spec)


class TextEncoder:
    """Encodes texts. A word is encoded once for as long as it is remembered."""

    def __init__(self, vocabulary: str, automaton: TokenAutomaton | None = None):
        parsed = parse_vocabulary(vocabulary)
        self.automaton = automaton or TokenAutomaton(parsed)
        self.special = parsed.special
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(parsed.special, key=len, reverse=True))) + ")")
        rules = json.loads(vocabulary)
        rules["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        rules["added_tokens"] = []
        rules["pre_tokenizer"]["pretokenizers"] = [rule for rule in rules["pre_tokenizer"]["pretokenizers"] if rule["type"] != "ByteLevel"]
        self.rules = Tokenizer.from_str(json.dumps(rules))
        self.cut = lru_cache(CUTS)(self._cut)
        label_of = {int(self.automaton.id_of[number]): label for number, label in self.automaton.labels.items()}
        label_of |= {number: text for text, number in self.special.items()}
        #: Labels by token id.
        self.labels = pa.array([label_of.get(number, "") for number in range(max(label_of) + 1)], pa.large_string())
        #: A word's place is given when it is first looked up. Its ids are ``counts`` many from ``starts`` on.
        self._remember(list(self.special))
        self.uses = np.zeros(len(self.known), np.int64)
        self._store(np.array([*self.special.values()], "<u4"), np.ones(len(self.known), np.int64))

    def _remember(self, words: list[str]) -> None:
        self.known = defaultdict(count(len(words)).__next__, zip(words, count()))

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.ids, self.counts, self.starts = ids, counts, np.cumsum(counts) - counts

    def _ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at some places, one word after the other, and their number per word."""
        counts = self.counts[places]
        ends = np.cumsum(counts)
        return self.ids[np.arange(counts.sum()) + np.repeat(self.starts[places] - ends + counts, counts)], counts

    def _cut(self, stretch: str) -> list[str]:
        """Normalised words and special strings of a stretch of text without white space."""
        found = []
        for part in self.cuts.split(stretch) if self.special and "<" in stretch else (stretch,):
            if part in self.special:
                found.append(part)
            elif part:
                found += [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
        return found

    @staticmethod
    def _is_plain(text: str) -> bool:
        return "<" not in text and (text.isascii() or max(text) <= FAMILIAR)

    def _words(self, text: str) -> list[str]:
        """Normalised words and special strings of a text."""
        if self._is_plain(text):
            return WORDS.findall(text.lower())
        found = []
        stretches = [w for w in SPACES.split(text) if w] if any(s in text for s in SEPARATORS) else text.split()
        for plain, group in groupby(stretches, self._is_plain):
            if plain:
                found += WORDS.findall(" ".join(group).lower())
            else:
                for stretch in group:
                    found += self.cut(stretch) if len(stretch) <= SHORT else self._cut(stretch)
        return found

    def _forget(self) -> None:
        """Keep the special strings and the words met most often."""
        words, places = list(self.known), np.fromiter(self.known.values(), np.int64, len(self.known))
        first = len(self.special)
        often = np.sort(np.argsort(-self.uses[places[first:]], kind="stable")[: REMEMBERED // 2])
        kept = [*range(first), *(first + often).tolist()]
        self._remember([words[k] for k in kept])
        self.uses = self.uses[places[kept]] // 2
        self._store(*self._ids_at(places[kept]))

    def _encode(self, texts: list[list[str]]) -> list[tuple[bytes, str]]:
        if len(self.known) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self._forget()
        before = len(self.known)
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64)
        new = list(islice(reversed(self.known), len(self.known) - before))[::-1]
        if new:
            ids, counts = self.automaton.spell(new)
            self._store(np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts]))
        self.uses = np.pad(self.uses, (0, len(new))) + np.bincount(places, minlength=len(self.counts))
        for word in new:
            if len(word) > SHORT:
                del self.known[word]
        ids, counts = self._ids_at(places)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, texts)])]
        decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.labels.take(pa.array(ids))), BLANK)
        ends = ends.tolist()
        return [(ids[a:b].tobytes(), text) for a, b, text in zip(ends, ends[1:], decoded.to_pylist(), strict=False)]

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[tuple[bytes, str]]]:
        """Token ids and decoded text of each text, for some texts at a time."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._words(text))
            size += len(text)
            if size >= AT_A_TIME:
                yield self._encode(waiting)
                waiting, size = [], 0
        if waiting:
            yield self._encode(waiting)


#: What ``encode_documents`` can return of each text, from its token ids and its decoded text.
OUTPUTS = {
    "ids": ("binary", lambda ids, decoded: ids),
    "decoded": ("string", lambda ids, decoded: decoded),
    "ids_sha256": ("string", lambda ids, decoded: hashlib.sha256(ids).hexdigest()),
    "decoded_sha256": ("string", lambda ids, decoded: hashlib.sha256(decoded.encode("utf-8")).hexdigest()),
}


def encode_documents(
    docs: DataFrame, tokenizer: str, outputs: tuple[str, ...] = ("ids", "decoded"), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text and the text decoded from them: ``doc_id``, ``n_tokens`` and the chosen ``outputs``.

    ``tokenizer`` is the path of a word-level BPE vocabulary (lower case, words end in a suffix). ``ids`` are
    little-endian unsigned 32-bit integers; ``decoded`` is the arcs' labels with blanks between. The names ending in
    ``_sha256`` are their digests in lowercase hex. A NULL text is encoded like an empty one, to no tokens. NULL and
    repeated ids are kept; other columns are not read.
    """
    vocabulary = read_tokenizer(tokenizer)
    compiled = docs.sparkSession.sparkContext.broadcast((without_merges(vocabulary), TokenAutomaton(parse_vocabulary(vocabulary))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has its own encoder, so that idle Python workers remember no words.
        encoder, makers = TextEncoder(*compiled.value), [OUTPUTS[name][1] for name in outputs]
        for batch in batches:
            at = 0
            for found in encoder.encode_all(text.as_py() or "" for text in batch["text"]):
                rows = [(len(ids) // 4, *(make(ids, decoded) for make in makers)) for ids, decoded in found]
                columns = [pa.array(column) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(rows)), *columns], ["doc_id", "n_tokens", *outputs])
                at += len(rows)

    read = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kinds = [f"doc_id {read.schema['doc_id'].dataType.simpleString()}", "n_tokens long", *(f"{name} {OUTPUTS[name][0]}" for name in outputs)]
    return read.mapInArrow(encode, ", ".join(kinds))


def encode_document_table(spark: SparkSession, source: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return encode_documents(docs, tokenizer_path("word_bpe_49k.json"), ("ids_sha256", "decoded_sha256"))
