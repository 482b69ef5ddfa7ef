"""Personal data and secrets replaced by keyed surrogates of the same type and form.

Characters are shuffled by a keyed permutation within their own kind (digit,
letter of a script), so punctuation, length, letter case and script stay and two
different values of one form can never get the same surrogate. The same value
gets the same surrogate everywhere, in any letter case. Names are drawn from
lists by script and gender instead; other, far longer lists serve to find them.
A name gets the same surrogate wherever a text has not given that to another name.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from armature.llm import names as known
from armature.llm.rows import other_columns, with_document
from armature.llm.words import text_chunks

KEY_SETTING = "armature.surrogate.key"
ROUNDS = 6

ALPHABETS = [
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "àáâäãåæçèéêëìíîïñòóôöõøùúûü",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
]
PLACE = {letter: (kind, i) for kind, letters in enumerate(ALPHABETS) for i, letter in enumerate(letters)}

TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Mme", "Mlle", "Madame", "Sra", "Srta", "Señora", "госпожа"],
    "m": ["Mr", "Sir", "Herr", "Herrn", "Monsieur", "Sr", "Señor", "господин"],
    "": ["Dr", "Prof"],
}
GIVEN_NAMES = {
    "latin": {
        "f": ["Anna", "Clara", "Elena", "Emma", "Helen", "Julia", "Laura", "Lucia", "Maria", "Marie", "Mary", "Sarah", "Sophie", "Susan"],
        "m": ["Carlos", "David", "Hans", "James", "John", "Juan", "Karl", "Louis", "Michael", "Paul", "Peter", "Pierre", "Robert", "Thomas"],
    },
    "cyrillic": {
        "f": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"],
        "m": ["Борис", "Иван", "Николай", "Олег", "Павел", "Сергей"],
    },
}
SURNAME_PARTS = {
    "latin": (["Ash", "Berg", "Cole", "Dun", "Ell", "Ford", "Grant", "Hart", "Kel", "Lind", "Mar", "North"], ["by", "don", "er", "field", "ham", "ley", "man", "son", "ton", "well"]),
    "cyrillic": (["Бел", "Волк", "Гор", "Зим", "Лебед", "Мороз", "Орл", "Сокол"], ["ин", "ов", "овский", "енко"]),
}
GENDER = {x: g for g, titles in TITLES.items() for x in titles}
TITLE_WORDS = frozenset(GENDER)
FIRST_NAMES = {x: "f" for x in known.FEMALE + known.CYRILLIC_FEMALE} | {x: "m" for x in known.MALE + known.CYRILLIC_MALE}
GENDER |= FIRST_NAMES
DOUBTFUL = frozenset(known.DOUBTFUL)
SURNAMES = frozenset(known.SURNAMES)
ALL_SURNAMES = SURNAMES.union(known.COMMON_SURNAMES)
OPENERS = frozenset(known.OPENERS)

_word = r"[A-ZÀ-ÞА-Я][\w'’-]+"
_titles = "|".join(x for own in TITLES.values() for x in own)
_introductions = "|".join(map(re.escape, known.INTRODUCTIONS))
_between = r"(?:[A-ZÀ-ÞА-Я]\.|von|van|vom|zu|zur|der|den|de|du|del|la|le|di|da|dos|ter|bin|al)"
CAPITALISED = re.compile(rf"\b{_word}(?: (?:{_between} ){{0,3}}{_word})+")
#: Kind, characters of which a text must hold one for the pattern to be tried, and the pattern.
PATTERNS = [
    ("email", "@", re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")),
    ("secret", "=:", re.compile(r"(?i)(?:key|secret|token|passw(?:or)?d|pwd)[\"']?\s*[=:]\s*[\"']?([^\s\"']{8,})")),
    ("secret", "0123456789", re.compile(r"(?<![\w-])(?:(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-[\w-]{20,})(?![\w-])")),
    ("iban", "0123456789", re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
    ("card", "0123456789", re.compile(r"(?<![\w+.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)")),
    ("ip", ".", re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)")),
    ("phone", "+", re.compile(r"(?<!\w)\+\d{1,3}(?:(?:\.\d{2,4}){2,4}|[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4})(?!\w|\.\d)")),
    ("phone", "0123456789", re.compile(r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])")),
    # National numbers: two digits at a time; an area code with a leading zero; nine digits in groups; a leading 8.
    ("phone", "0", re.compile(r"(?<![\w+.,/-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,10})(?![\w-]|[.,]\d)")),
    ("phone", "0", re.compile(r"(?<![\w+.,/-])(?=\(?0(?:[ ()/-]{0,3}\d){7,12}(?![\w-]))(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))\d{2,9}(?:[ -]\d{1,6}){0,4}(?![\w-]|[.,]\d)")),
    ("phone", "6789", re.compile(r"(?<![\w+.,/-])(?<!\d )[6-9]\d\d(?:(?: \d\d){3}|(?: \d{3}){2})(?! ?\d|[\w-]|[.,]\d)")),
    ("phone", "8", re.compile(r"(?<![\w+.,/-])8[ -]?(?:\(\d{3}\)|\d{3})[ -]\d{3}[ -]\d\d[ -]\d\d(?![\w-]|[.,]\d)")),
    ("ssn", "-", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    ("person", "", re.compile(rf"\b(?:(?:{_titles})\b\.? (?:{_word})(?: {_word})?)")),
    ("person", known.INTRODUCTIONS, re.compile(rf"(?:{_introductions})\s+({_word}(?: {_word}){{0,2}})")),
]


def _noise(key: str, *parts: object) -> bytes:
    return hashlib.blake2b(repr(parts).encode(), key=hashlib.sha256(key.encode()).digest()).digest()


def permute(values: list[int], size: int, key: str, kind: str) -> list[int]:
    """A keyed one-to-one mapping of lists of numbers below ``size`` to lists of the same length."""
    half = len(values) // 2
    left, right = values[:half], values[half:]
    for step in range(ROUNDS):
        noise = b""
        while len(noise) < 2 * len(right):
            noise += _noise(key, kind, size, step, len(noise), left)
        right = [(x + noise[2 * i] * 256 + noise[2 * i + 1]) % size for i, x in enumerate(right)]
        left, right = right, left
    return left + right if ROUNDS % 2 == 0 else right + left


def disguise(text: str, key: str, kind: str) -> str:
    """Permute the characters of each alphabet among the values of that alphabet."""
    letters = list(text)
    for number, alphabet in enumerate(ALPHABETS):
        at = [i for i, x in enumerate(letters) if PLACE.get(x.lower(), (-1,))[0] == number]
        if at:
            new = permute([PLACE[letters[i].lower()][1] for i in at], len(alphabet), key, kind)
            for i, x in zip(at, new, strict=True):
                letters[i] = alphabet[x].upper() if letters[i].isupper() else alphabet[x]
    return "".join(letters)


def luhn_digit(digits: str) -> int:
    """The check digit that makes a card number valid."""
    doubled = [int(x) * (2 - i % 2) for i, x in enumerate(reversed(digits))]
    return -sum(x // 10 + x % 10 for x in doubled) % 10


def surrogate(kind: str, value: str, key: str) -> str:
    """The replacement of a value other than a name."""
    if kind == "email":
        name, ending = value.rsplit(".", 1)
        return f"{disguise(name, key, kind)}.{ending}"
    if kind == "phone" and (prefix := re.match(r"\+\d{1,3}(?=\D)|\+\d|\(?0\d", value)):
        return prefix[0] + disguise(value[prefix.end() :], key, kind)
    if kind == "ip":
        octets = permute([int(x) for x in value.split(".")], 256, key, kind)
        return ".".join(map(str, octets))
    if kind == "card":
        old, new = re.sub(r"\D", "", value[:-1]), disguise(value[:-1], key, kind)
        # A valid number stays valid, an invalid one stays as far off.
        return new + str((luhn_digit(re.sub(r"\D", "", new)) + int(value[-1]) - luhn_digit(old)) % 10)
    if kind == "secret" and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        digits = "".join(f"{x:x}" for x in permute([int(x, 16) for x in value], 16, key, kind))
        return digits.upper() if value.isupper() else digits
    if kind == "iban":
        return value[:2] + disguise(value[2:], key, kind)
    return disguise(value, key, kind)


class Names:
    """Surrogates for the names of one text: a name keeps its surrogate, and no two share one."""

    def __init__(self, key: str):
        self.key, self.given = key, {}

    def replace(self, value: str) -> str:
        words = value.split(" ")
        gender = next((g for x in words if (g := GENDER.get(plain(x.rstrip(".")), ""))), "")
        parts = [i for i, x in enumerate(words) if x.rstrip(".") not in TITLE_WORDS and x[:1].isupper() and x[-1] != "."]
        for i in parts:
            name = plain(words[i])
            first_name = i != parts[-1] or (name in FIRST_NAMES and len(parts) == 1)
            new = self._name(name, GENDER.get(name, "") or gender if first_name else None)
            words[i] = new if name == words[i] else new.upper()
        return " ".join(words)

    def _name(self, word: str, gender: str | None) -> str:
        if word not in self.given:
            script = "cyrillic" if "А" <= word[0] <= "я" else "latin"
            own = GIVEN_NAMES[script]
            stems, endings = SURNAME_PARTS[script]
            pool = [a + b for a in stems for b in endings]
            if gender is not None:
                pool = own[gender] if gender else own["f"] + own["m"]
            start = int.from_bytes(_noise(self.key, "name", word)[:8], "big")
            taken = {*self.given, *self.given.values(), word}
            turns = (pool[(start + i) % len(pool)] for i in range(len(pool)))
            self.given[word] = next((x for x in turns if x not in taken), None) or disguise(word, self.key, "name")
        return self.given[word]


def plain(word: str) -> str:
    """A name with only its first letter large."""
    return word.title() if word.isupper() else word


def find_people(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of names without a title: a known first name and what follows, or a word before a known surname."""
    for match in CAPITALISED.finditer(text):
        words = match[0].split(" ")
        names = [plain(re.sub(r"['’]s$", "", x)) for x in words]
        starts = [match.start()]
        for word in words:
            starts.append(starts[-1] + len(word) + 1)
        opens_sentence = text[: match.start()].rstrip(" \t\"'«“„(")[-1:] in ("", ".", "!", "?", ":", ";", "\n", "…")
        i = 0
        while i < len(words) - 1:
            first, last = names[i].split("-")[0], i + 1
            unsure = first not in FIRST_NAMES or first in DOUBTFUL
            at_start = i == 0 and opens_sentence
            while last < len(words) - 1 and (names[last] in FIRST_NAMES or names[last] in DOUBTFUL or words[last][0].islower() or words[last][-1] == "."):
                last += 1
            if unsure and (at_start or first not in DOUBTFUL) and any(x.split("-")[0] in FIRST_NAMES for x in names[i + 1 : last]):
                # The name begins with a known first name further on.
                i += 1
                continue
            surname = names[last]
            by_ending = surname.endswith(known.CYRILLIC_SURNAME_ENDINGS)
            if first in DOUBTFUL:
                found = surname in ALL_SURNAMES or by_ending
            else:
                found = first in FIRST_NAMES or (
                    (surname in SURNAMES or by_ending) and words[i][0].isupper() and words[i][-1] != "." and names[i] not in OPENERS
                )
            if found and names[i] not in TITLE_WORDS:
                # An unknown word that opens a sentence is large anyway, so only the surname is sure.
                begin = last if at_start and first not in FIRST_NAMES and first not in DOUBTFUL else i
                yield starts[begin], starts[last] + len(re.sub(r"['’]s$", "", words[last]))
                i = last
            i += 1


def find_mentions(text: str, people: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end of single first names and surnames of the people found, unless the text also has them as plain words."""
    words = {re.sub(r"['’]s$", "", x) for value in people for x in value.split(" ")}
    names = {plain(x) for x in words if len(x) > 2 and x[0].isupper() and x[-1] != "." and x not in TITLE_WORDS}
    names = [x for x in names if not re.search(rf"(?<!\w){re.escape(x.lower())}(?!\w)", text)]
    if names:
        either = "|".join(re.escape(y) for x in sorted(names) for y in (x, x.upper()))
        yield from (x.span() for x in re.finditer(rf"(?<![\w-])(?:{either})(?![\w-])", text))


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in order and without overlap."""
    entities = without_overlap(find_patterns(text))
    people = [text[a:b] for a, b, kind in entities if kind == "person"]
    if people:
        mentions = [(start, len(PATTERNS), end, "person") for start, end in find_mentions(text, people)]
        entities = without_overlap([(start, -1, end, kind) for start, end, kind in entities] + mentions)
    return entities


def find_patterns(text: str) -> list[tuple[int, int, int, str]]:
    """Start, order of preference, end and kind of all that looks like an entity."""
    found = []
    for order, (kind, needed, pattern) in enumerate(PATTERNS):
        if not needed or any(x in text for x in needed):
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                found.append((start, order, end, kind))
    return found + [(start, len(PATTERNS), end, "person") for start, end in find_people(text)]


def without_overlap(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Start, end and kind of the entities that begin first, in order."""
    entities, reached = [], 0
    for start, _, end, kind in sorted(found):
        if start >= reached:
            entities.append((start, end, kind))
            reached = end
        elif kind == "person" == entities[-1][2] and end > reached:
            # A title and the full name behind it are one person.
            entities[-1] = (entities[-1][0], end, kind)
            reached = end
    return entities


def replace_entities(text: str, key: str) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with surrogates, and where they lie in it."""
    entities = find_entities(text)
    originals = {text[a:b] for a, b, _ in entities}
    names, chosen = Names(key), {}
    # Full names first: they tell first names from surnames and carry the gender.
    for value in sorted({text[a:b] for a, b, kind in entities if kind == "person"}, key=lambda x: (-x.count(" "), x)):
        chosen["person", value] = names.replace(value)
    pieces, placed, length, done = [], [], 0, 0
    for start, end, kind in entities:
        value = text[start:end]
        if (kind, value) not in chosen:
            new = surrogate(kind, value, key)
            while new in originals and new != value:
                new = surrogate(kind, new, key)
            chosen[kind, value] = new
        new = chosen[kind, value]
        pieces += [text[done:start], new]
        length += start - done
        placed.append((length, length + len(new), kind))
        length += len(new)
        done = end
    return "".join([*pieces, text[done:]]), placed


def surrogate_key(spark: SparkSession) -> str:
    """The key that the session setting ``armature.surrogate.key`` holds, or a fresh random one.

    Set it to get the same surrogates in several runs.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, the number of entities and their spans in the new text.

    NULL stays NULL without entities. Repeated rows get equal results, whatever the
    executor. ``document`` holds the other columns of the input. ``key`` decides all surrogates: keep it
    secret, as whoever has it can search for the original of a surrogate.
    """

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch, texts in text_chunks(batches):
            new = [replace_entities(x.decode("utf-8", "replace"), key) for x in texts]
            present = batch.column("text").is_valid().to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([x if y else None for (x, _), y in zip(new, present, strict=True)], pa.string()),
                    pa.array([len(x) for _, x in new], pa.int32()),
                    pa.array([[dict(zip(("start", "end", "kind"), y, strict=True)) for y in x] for _, x in new], spans),
                    batch.column("document"),
                ],
                ["doc_id", "text", "n_entities", "entities", "document"],
            )

    schema = "doc_id long, text string, n_entities int, entities array<struct<start: int, end: int, kind: string>>"
    rows = documents.select("doc_id", "text", other_columns(documents))
    return rows.mapInArrow(replace, with_document(schema, rows))


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(documents, surrogate_key(spark)).drop("document")
