"""Replace personal data and secrets with surrogates of the same kind and format.

A surrogate is a keyed permutation of its original: letters become letters of the
same script and case, and where known of the same sound class; digits become digits,
and separators stay.  No value is its own surrogate.  Equal
values therefore get equal surrogates in every document (coreference), and different
values of one kind and format never collide, without any table of values.  Given
names are permuted within the known names of the same gender; a permuted name that
happens to be a known one is permuted again, which keeps the mapping one-to-one.

People are found by titles, by known given names and by phrases that introduce, greet
or quote somebody.  Phone numbers are found in the international form, in the national
forms of English, French, German and Spanish texts, and in any form after a word like
"phone".
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that may stand for each other: digits, vowels, consonants and other scripts.
# Letters and digits outside these stand for others of their kind in the same block.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñ",
           "абвгдежзийклмнопрстуфхцчшщэюя", "αβγδεζηθικλμνξοπρστυφχψω"]
HEX = "0123456789abcdef"
CLASS_OF = {c: members for members in CLASSES for c in members}
LARGE_BLOCKS = [range(0x3400, 0x4DC0), range(0x4E00, 0xA000), range(0xAC00, 0xD7A4), range(0x20000, 0x2A6E0)]

# Common given names by gender, to recognise and to exchange.
FEMALE = ["Anna", "Maria", "Emma", "Laura", "Julia", "Sarah", "Sophie", "Claire", "Marie", "Camille", "Élodie",
          "Lucía", "Carmen", "Elena", "Isabel", "Karin", "Ursula", "Heike", "Sabine", "Emily", "Olivia", "Jessica",
          "Linda", "Susan", "Karen", "Nancy", "Alice", "Julie", "Nathalie", "Pilar"]
MALE = ["James", "John", "Robert", "Michael", "William", "David", "Thomas", "Peter", "Paul", "Daniel", "Hans",
        "Klaus", "Jürgen", "Stefan", "Wolfgang", "Pierre", "Jean", "Louis", "Antoine", "Nicolas", "José", "Carlos",
        "Miguel", "Javier", "Diego", "Pablo", "George", "Edward", "Henry", "Oliver"]
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Mister", "Sir", "Lady", "Herr", "Herrn", "Frau", "Señor", "Señora", "Sr", "Sra",
          "Srta", "Don", "Doña", "Monsieur", "Madame", "Mme", "Mlle", r"M(?=\.)", "Prof", "Dr", "Dra"]
# Phrases before a name, and words before or after a full name, that say a person is meant.
INTRODUCTIONS = ["[Nn]ame is", "[Nn]ame ist", "heiße", "heißt", "[Nn]om est", "m'appelle", "s'appelle", "[Mm]e llamo",
                 "se llama", "[Nn]ombre es", "[Rr]egards,", "[Ss]incerely,", "Grüßen,?", "[Cc]ordialement,",
                 "[Aa]tentamente,", "[Ss]aludos,",
                 "(?:[Mm]y|[Hh]is|[Hh]er) (?:wife|husband|son|daughter|brother|sister|mother|father|friend|boss)",
                 "(?:[Mm]eine?|[Ss]eine?|[Ii]hre?) (?:Frau|Mann|Sohn|Tochter|Bruder|Schwester|Mutter|Vater|Freund(?:in)?)",
                 "(?:[MmSs]on|[MmSs]a) (?:femme|mari|fils|fille|frère|sœur|mère|père|amie?)",
                 "(?:[Mm]i|[Ss]u) (?:esposa|esposo|marido|hij[oa]|herman[oa]|madre|padre|amig[oa])"]
GREETINGS = ["Dear", "Liebe", "Lieber", "Cher", "Chère", "Querido", "Querida", "Estimado", "Estimada"]
BEFORE_FULL = ["I am", "I'm", "[Nn]ame:", "[Nn]om ?:", "[Nn]ombre:", "[Cc]ontact:?", "[Pp]atient(?:in)?:", "[Cc]lient:",
               "[Ss]igned:?", "[Bb]y", "[Ii]ch bin", "[Jj]e suis", "[Ss]oy", "sagte?", "schrieb", "erklärte", "a dit",
               "a déclaré", "dijo", "escribió", "said", "told",
               "[Aa]sk", "[Tt]ell", "[Cc]all", "[Ee]mail", "[Mm]eet", "[Tt]hanks? to", "[Ff]ragen Sie", "[Dd]emandez à",
               "[Pp]regunte a"]
AFTER_FULL = ["said", "says", "told", "wrote", "writes", "was born", "sagte?", "schrieb", "erklärte", "wurde geboren",
              "a dit", "a déclaré", "a écrit", "est née?", "dijo", "dice", "escribió", "nació"]
# Words that begin a sentence before a name.
OPENERS = ("(?:The|Then|But|And|When|While|As|If|So|After|Yesterday|Today|Later|Der|Die|Das|Dann|Und|Aber|Als|Le|La|Les"
           "|Et|Mais|Puis|Quand|El|Los|Las|Pero|Cuando|Luego)")

MARKS = "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c)[0] == "M")
LETTERS = rf"(?:[^\W\d_]|[{MARKS}])+"
NAME = rf"(?:[^\W\d_a-z]['’])?[^\W\d_a-z]{LETTERS}(?:-[^\W\d_a-z]{LETTERS})?"
NEXT = rf" (?:[A-Z]\. )?(?:(?:v[ao]n|zu|de[lnr]?|d[aiu]|l[ae]|y) ){{0,2}}{NAME}"
KINDS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?i:(?:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?)(?P<value>[^\s\"'<>]{6,})"
              r"|\b(?P<key>AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-[\w-]{20,})",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "phone": r"(?<!\w)(?:(?:(?:\+\d{1,3}[ .-]?|00[1-9]\d{0,2}[ .-])(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,5}\) ?"
             r"|\d{3}[.-](?=\d{3}[.-]))\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             # 06 12 34 56 78; 0171 2345678 or 020 7946 0958; 0612345678
             r"|0[1-9](?P<gap>[ .-])\d\d(?:(?P=gap)\d\d){3}|0[1-9]\d{1,4}(?: ?/ ?|[ -])\d(?:[ -]?\d){5,8}"
             r"|(?<!ISBN )(?<!ISBN: )0[1-9]\d{8,9}"
             # 555 123 4567; 612 34 56 78 or 91 123 45 67; 612 345 678, but no round number
             r"|(?<!\d )(?:[2-9]\d\d \d{3} \d{4}|[6-9]\d\d \d\d \d\d \d\d|9\d \d{3} \d\d \d\d"
             r"|[6-9]\d\d \d{3} (?!000)\d{3}(?! \d))"
             r"|(?:[Tt][eé]l(?:[eé](?:fon|phone)[a-z]*)?|[Pp]hone|[Mm]obile?|[Mm]óvil|[Hh]andy|[Pp]ortable|[Ff]ax|[Cc]all"
             r"|[Rr]ufnummer|WhatsApp)(?: number| is| ist| est| es)?[.:]{0,2} ?"
             r"(?!\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?P<value>\d(?:[ ./-]?\d){5,13}))(?!\w)",
}
PATTERNS = {kind: re.compile(pattern) for kind, pattern in KINDS.items()}
TITLE = rf"(?:(?:{'|'.join(TITLES)})\b\.? )"
PERSON = re.compile(
    rf"(?<!\w)(?:{TITLE}+(?:(?:v[ao]n|zu|de[lr]?|la) ){{0,2}}(?P<titled>{NAME}(?:{NEXT}){{0,2}})"
    rf"|(?P<full>(?:{'|'.join(FEMALE + MALE)}){NEXT})"
    rf"|(?:{'|'.join(INTRODUCTIONS)})\s(?!{TITLE})(?P<introduced>{NAME}(?:{NEXT}){{0,2}})"
    rf"|(?:{'|'.join(GREETINGS)}) (?!{TITLE})(?P<greeted>{NAME}(?:{NEXT})?)(?=\s*[,!:\n])"
    rf"|(?:{'|'.join(BEFORE_FULL)}) (?!{TITLE}|{OPENERS} )(?P<meant>{NAME}(?:{NEXT}){{1,2}})"
    rf"|(?<![Tt]he )(?!{OPENERS} )(?P<quoted>{NAME}(?:{NEXT}){{1,2}}),? (?:{'|'.join(AFTER_FULL)})(?!\w))")
# Greeted by what they are and not by name.
ROLES = re.compile(r"(?:Sirs?|Madam|All|Team|Customers?|Friends?|Colleagues?|Readers?|Members?|Koll|Kund|Freund|Gäste|Leser"
                   r"|Eltern|Familie|Mitglied|Clients?|Amie?s?|Collègues?|Client[ea]s?|Amig|Colega|Santa|Diary|God|Gott)")
DIGIT = re.compile(r"\d")
DIGIT_GAP = re.compile(r"\D")
ROUNDS = 6


def keyed_number(key: bytes, *parts: object) -> int:
    data = "\x1f".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=64).digest(), "big")


@lru_cache(None)
def letters_of(block: range, category: str) -> str:
    """The characters of a category in a block; of letters with case, the small ones."""
    return "".join(c for c in map(chr, block) if c not in CLASS_OF and unicodedata.category(c) == category
                   and (category != "Ll" or small(c.upper()) == c != c.upper()))


def small(char: str) -> str:
    """The small form of a capital letter, if that leads back to it; else ``char``."""
    lower = char.lower()
    return lower if len(lower) == 1 and lower.upper() == char else char


def exchangeable(char: str) -> str | None:
    """The characters that may stand for a small letter, a digit or a letter without case."""
    if char in CLASS_OF or not char.isalnum():
        return CLASS_OF.get(char)
    code = ord(char)
    block = next((b for b in LARGE_BLOCKS if code in b), range(code & ~127, min((code | 127) + 1, sys.maxunicode)))
    members = letters_of(block, unicodedata.category(char))
    return members if char in members else None


def moved_on(values: tuple[int, int], sizes: tuple[int, int], key: bytes, *context: object) -> tuple[int, int]:
    """The next of all pairs under ``sizes``, in an order that only the key tells.

    The two halves are shifted in turn by a keyed function of each other, which gives the
    pair's place in that order; the same steps back from the following place give its
    successor.  All pairs form one ring, so no two share a successor and none is its own.
    """
    pair = list(values)
    for r in range(ROUNDS):
        h = r % 2
        pair[h] = (pair[h] + keyed_number(key, *context, r, pair[1 - h])) % sizes[h]
    pair = list(divmod((pair[0] * sizes[1] + pair[1] + 1) % (sizes[0] * sizes[1]), sizes[1]))
    for r in reversed(range(ROUNDS)):
        h = r % 2
        pair[h] = (pair[h] - keyed_number(key, *context, r, pair[1 - h])) % sizes[h]
    return pair[0], pair[1]


def permute(text: str, key: bytes, kind: str, alphabet: str | None = None) -> str:
    """A keyed one-to-one exchange of ``text`` among all texts of its format.

    Only a text without exchangeable characters stays as it is.  Case and separators stay where they are and don't change the exchange: one number
    written with spaces and with hyphens gets one surrogate in both forms.
    """
    lower = [small(c) for c in text]
    sets = [alphabet if alphabet and c in alphabet else exchangeable(c) for c in lower]
    places = [i for i, s in enumerate(sets) if s]
    form = "".join(str(CLASSES.index(s)) if s in CLASSES else "h" if s == alphabet else s[0] for s in sets if s)
    half = len(places) // 2
    halves = [places[:half], places[half:]]
    values, sizes = [0, 0], [1, 1]
    for h, own in enumerate(halves):
        for i in own:
            values[h] = values[h] * len(sets[i]) + sets[i].index(lower[i])
            sizes[h] *= len(sets[i])
    values = list(moved_on(values, sizes, key, kind, form))
    out = list(text)
    for h, own in enumerate(halves):
        for i in reversed(own):
            values[h], index = divmod(values[h], len(sets[i]))
            out[i] = sets[i][index].upper() if text[i] != lower[i] else sets[i][index]
    return "".join(out)


def card_digit(digits: str) -> int:
    """The last digit that makes a card number starting with ``digits`` valid."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return -(doubled + sum(int(d) for d in digits[-2::-2])) % 10


def account_check(number: str) -> int:
    """The number that an IBAN's check digits are drawn from: 1 when they are right."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97


class Surrogates:
    """Finds entities in texts and replaces them under one secret key."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode()).digest()
        self.given = {}
        for names in (FEMALE, MALE):
            order = sorted(names, key=lambda n: keyed_number(self.key, "given", n))
            self.given.update(zip(order, order[1:] + order[:1]))

    def name(self, word: str) -> str:
        if word in self.given:
            return self.given[word]
        new = permute(word, self.key, "name")
        while new in self.given:  # taken: walk on along the permutation
            new = permute(new, self.key, "name")
        return new

    def account(self, text: str) -> str:
        """An IBAN of the same country; right check digits stay right, and wrong ones wrong."""
        if account_check(text.replace(" ", "")) == 1:
            new = text[:2] + "00" + permute(text[4:], self.key, "iban")
            return f"{new[:2]}{98 - account_check(new.replace(' ', '')):02d}{new[4:]}"
        new = text[:2] + permute(text[2:], self.key, "iban")
        while account_check(new.replace(" ", "")) == 1:  # taken by a right one: walk on
            new = new[:2] + permute(new[2:], self.key, "iban")
        return new

    def value(self, kind: str, text: str) -> str:
        if kind == "ip":  # each half of the address among all of its values
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return permute(text, self.key, kind)
            a, b = parts[0] << 8 | parts[1], parts[2] << 8 | parts[3]
            a, b = moved_on((a, b), (65536, 65536), self.key, kind)
            return f"{a >> 8}.{a & 255}.{b >> 8}.{b & 255}"
        if kind == "card":  # the issuer stays, and so does whether the last digit is right
            new = text[0] + permute(text[1:-1], self.key, kind)
            off = int(text[-1]) - card_digit(DIGIT_GAP.sub("", text[:-1]))
            return new + str((card_digit(DIGIT_GAP.sub("", new)) + off) % 10)
        if kind == "iban":
            return self.account(text)
        if kind == "phone":  # the country stays, and so does a leading zero
            head = re.match(r"\+\d{1,3}(?=\D)|\+\d|\(?0|", text)[0]
            new = permute(text[len(head):], self.key, kind)
            while not head and DIGIT.search(new)[0] == "0":  # taken by one with a leading zero: walk on
                new = permute(new, self.key, kind)
            return head + new
        if kind == "secret" and set(text.lower()) <= set(HEX):
            return permute(text, self.key, kind, HEX)
        if kind == "email":  # the top-level domain stays
            head, dot, top = text.rpartition(".")
            return permute(head, self.key, kind) + dot + top
        return permute(text, self.key, kind)

    def __call__(self, text: str | None) -> tuple[str | None, int]:
        """The text with surrogates, and how many entities it held."""
        if not text:
            return text, 0
        count = 0

        def replacer(kind: str) -> Callable[[re.Match], str]:
            def replace(m: re.Match) -> str:
                nonlocal count
                count += 1
                part = next((g for g in ("value", "key") if g in m.re.groupindex and m[g]), 0)
                return text[m.start():m.start(part)] + self.value(kind, m[part]) + text[m.end(part):m.end()]
            return replace

        spans: list[tuple[int, int, str]] = []  # kinds in order; a later kind never touches an earlier one's text
        possible = [k for k in KINDS if (k == "secret" and ("=" in text or ":" in text or DIGIT.search(text)))
                    or (k == "email" and "@" in text) or (k not in ("secret", "email") and DIGIT.search(text))]
        for kind in possible:
            replace = replacer(kind)
            for m in PATTERNS[kind].finditer(text):
                if all(m.end() <= a or m.start() >= b for a, b, _ in spans):
                    spans.append((m.start(), m.end(), replace(m)))
        people = {w for m in PERSON.finditer(text) if not (m["greeted"] and ROLES.match(m["greeted"]))
                  for w in re.split(r"[ -]", m[m.lastgroup]) if not w.islower() and w[-1:] != "."}
        if people:  # a person's names are replaced wherever the text repeats them
            mention = re.compile(r"(?<!\w)(?:" + "|".join(sorted(map(re.escape, people), key=len, reverse=True)) + r")(?!\w)")
            for m in mention.finditer(text):
                if all(m.end() <= a or m.start() >= b for a, b, _ in spans):
                    count += 1
                    spans.append((m.start(), m.end(), self.name(m[0])))
        if not spans:
            return text, 0
        out, at = [], 0
        for a, b, new in sorted(spans):
            out += [text[at:a], new]
            at = b
        return "".join(out) + text[at:], count


def surrogate_key() -> str:
    """The environment's SURROGATE_KEY; without one, a new random key, which nobody will know."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def surrogate_column(text: Column, key: str) -> Column:
    """Struct (text, n_entities) of a text column with its entities replaced; null stays null."""

    @F.pandas_udf("text string, n_entities int")
    def surrogates(texts: pd.Series) -> pd.DataFrame:
        replace = Surrogates(key)
        return pd.DataFrame([replace(t) for t in texts], columns=["text", "n_entities"])

    return surrogates(text)


def with_surrogates(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the text with surrogates and n_entities, the number replaced.

    Texts without entities come back unchanged, as do null and empty ones.  ``key`` must
    stay secret: whoever has it can compute the originals.  Repeated rows each give a row,
    and an empty table gives an empty table.
    """
    return (docs.select(F.col(id_col), surrogate_column(F.col(text_col), key).alias("made"))
            .select(id_col, F.col("made.text").alias("text"), F.col("made.n_entities").alias("n_entities")))
