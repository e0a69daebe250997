"""Replace personal data by surrogates of the same type, format, script and gender.

Each value found is permuted under a key: digits become digits, vowels and
consonants stay what they are, in their script and case, and given names go to
given names of the same gender and script. A permutation gives different
values different surrogates, and the same value the same surrogate wherever
it occurs, in any format; so no table of values has to be kept or shared.
``colliding_surrogates`` checks this on a corpus.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, stage

KEY = "surrogates-1"       # of the registered query; give a secret one for real data
ROUNDS = 8
MOST_ATTEMPTS = 5          # at keys under which no two values get the same surrogate

# Given names by script and gender, as many in each list as to hide one well.
GIVEN = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark "
    "Paul Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Jason Edward Jeffrey Ryan Jacob "
    "Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander "
    "Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Peter "
    "Kyle Noah Ethan Jeremy Christian Walter Keith Austin Roger Terry Sean Gerald Carl Dylan Harold "
    "Jordan Jesse Bryan Lawrence Arthur Gabriel Bruce Logan Albert Willie Alan Eugene Russell Vincent "
    "Philip Bobby Johnny Bradley Christopher Donald Ralph Roy Louis Liam Oliver Oscar Harry Simon Martin "
    "Ian Graham Stuart Neil Colin Craig Derek Trevor Hugh Leo Lucas Mason Elijah Owen Caleb Isaac Connor "
    "Evan Luke Max Felix Hans Klaus Jürgen Günter Wolfgang Dieter Manfred Uwe Heinz Helmut Gerhard Werner "
    "Horst Bernd Rainer Matthias Stefan Andreas Markus Sebastian Tobias Florian Jan Jens Lars Sven "
    "Torsten Thorsten Ralf Rolf Karl Kurt Fritz Friedrich Heinrich Johannes Jonas Lukas Moritz Niklas "
    "Philipp Dirk Holger Jörg Kai Olaf Axel Christoph Maximilian Jean Pierre Michel André Philippe Alain "
    "Jacques Bernard Marcel René Roland Christophe Nicolas Laurent Frédéric Sébastien Julien Olivier "
    "Thierry Pascal Éric Stéphane Guillaume Antoine François Gérard Claude Yves Guy Denis Hervé Didier "
    "Bruno Luc Mathieu Maxime Romain Thibault Étienne Rémi Hugo Théo Émile Henri Antonio José Manuel "
    "Francisco Juan Javier Carlos Jesús Alejandro Miguel Rafael Pedro Ángel Pablo Sergio Fernando Jorge "
    "Luis Alberto Álvaro Diego Adrián Raúl Enrique Ramón Vicente Iván Rubén Óscar Andrés Joaquín Santiago "
    "Eduardo Víctor Roberto Mario Jaime Ignacio Marcos Salvador Ricardo Emilio Julio Guillermo Tomás "
    "Agustín Gonzalo Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Ibrahim Mustafa Mehmet Yusuf Raj "
    "Amit Sanjay Vijay Ravi Arjun Hiroshi Kenji Wei",
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Sandra Ashley "
    "Emily Donna Betty Margaret Kimberly Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon "
    "Laura Cynthia Dorothy Amy Kathleen Angela Shirley Emma Brenda Pamela Nicole Anna Samantha Katherine "
    "Christine Debra Rachel Carolyn Janet Maria Olivia Heather Helen Catherine Diane Julie Victoria Joyce "
    "Lauren Kelly Christina Ruth Joan Virginia Judith Evelyn Hannah Andrea Megan Cheryl Jacqueline "
    "Madison Teresa Abigail Sophia Martha Sara Gloria Janice Kathryn Ann Anne Isabella Judy Charlotte "
    "Julia Alice Denise Frances Danielle Marilyn Natalie Beverly Diana Brittany Theresa Kayla Alexis "
    "Doris Lori Tiffany Rose Grace Amelia Mia Ava Ella Lily Chloe Lucy Sophie Jane Claire Fiona Gillian "
    "Hazel Eleanor Molly Zoe Leah Audrey Ursula Monika Petra Sabine Renate Helga Karin Brigitte Ingrid "
    "Erika Gisela Gabriele Susanne Birgit Heike Martina Angelika Claudia Silke Kerstin Anja Katrin Katja "
    "Tanja Nadine Stefanie Melanie Daniela Christa Elke Ute Jutta Heidi Hannelore Inge Ilse Gerda Frieda "
    "Greta Johanna Lena Lea Leonie Marie Franziska Katharina Annika Silvia Anke Antje Doreen Nathalie "
    "Isabelle Sylvie Françoise Monique Valérie Sandrine Véronique Céline Chantal Stéphanie Aurélie Émilie "
    "Camille Léa Manon Chloé Inès Juliette Élodie Hélène Martine Dominique Florence Corinne Pauline "
    "Mathilde Margaux Delphine Virginie Caroline Geneviève Élise Amélie Odile Simone Carmen Josefa Isabel "
    "Dolores Pilar Ana Cristina Antonia Francisca Mercedes Rosa Lucía Marta Elena Concepción Raquel "
    "Manuela Rosario Juana Beatriz Encarnación Nuria Irene Montserrat Rocío Mónica Alba Alicia Ángela "
    "Sonia Marina Susana Yolanda Natalia Margarita María Eva Inmaculada Paula Sofía Fátima Aisha Fatima "
    "Leila Zeynep Ayşe Priya Anita Sunita Yuki Mei",
    "Александр Дмитрий Сергей Андрей Алексей Михаил Иван Николай Павел Виктор Игорь Олег Юрий Антон Роман Максим",
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия Дарья Ксения Вера Галина Людмила Нина",
    "Γιώργος Δημήτρης Νίκος Κώστας Γιάννης Παναγιώτης Βασίλης Χρήστος Αθανάσιος Μιχάλης Σπύρος Πέτρος Θωμάς Ηλίας Μάριος Λουκάς",
    "Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Κωνσταντίνα Παρασκευή Άννα Ιωάννα Χριστίνα Ευαγγελία Φωτεινή Ειρήνη",
)
TITLES = frozenset("""Mr Mrs Ms Miss Dr Prof Professor Sir Madam Herr Herrn Frau Fräulein M Mme Mlle Monsieur Madame
    Mademoiselle Maître Sr Sra Srta Señor Señora Señorita Don Doña""".split())
NAMES = {name: tuple(names.split()) for names in GIVEN for name in names.split()}

# Letters that may stand for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
           "áàâäãåéèêëíìîïóòôöõøúùûü", "ÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕØÚÙÛÜ", "çñßšžčřłńśćźďťňğş", "ÇÑŠŽČŘŁŃŚĆŹĎŤŇĞŞ",
           "ёіїє", "ЁІЇЄ", "йьъґ", "ЙЬЪҐ", "άέήίόύώ", "ΆΈΉΊΌΎΏ")


def other_classes() -> list[str]:
    """All further letters and digits, by script and category."""
    known, groups = set("".join(CLASSES)), {}
    for c in map(chr, range(0x80, 0x30000)):
        kind = unicodedata.category(c)
        if c not in known and kind in ("Lu", "Ll", "Lo", "Nd"):
            groups.setdefault((unicodedata.name(c, "").split(" ")[0].split("-")[0], kind), []).append(c)
    return ["".join(group) for group in groups.values() if len(group) > 1]


CLASS_OF = {c: (letters, at) for letters in (*CLASSES, *other_classes()) for at, c in enumerate(letters)}

def one_of(words: Iterable[str]) -> str:
    """A pattern for any of ``words``, grouped by first letter so that few are tried at each place."""
    groups: dict[str, list[str]] = {}
    for word in sorted(words, key=len, reverse=True):
        groups.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in groups.items())


# A word that starts with a capital, or with a letter of a script without case.
SMALL = "".join(c for c in map(chr, range(0x80, 0x2000)) if c.islower())
CAPITAL = rf"[^\W\d_a-z{SMALL}]"
# Vowel signs and accents of their own belong to the word.
MARKS = "".join(c for c in map(chr, range(0x300, 0x2000)) if unicodedata.category(c)[0] == "M")
LETTER = rf"[\w{MARKS}]"
LETTERS = re.compile(f"{LETTER}+")
WORD = rf"{CAPITAL}(?:['’]{CAPITAL})?{LETTER}+(?:-{CAPITAL}{LETTER}+)*"
BETWEEN = rf"(?:{CAPITAL}\.[ ]|(?:van|von|der|den|zu|de|del|la|las|los|du|di|da|le)[ ]){{0,3}}"
NAME = rf"(?={CAPITAL})(?:{one_of(NAMES)})(?!\w)"
TITLE = rf"(?={CAPITAL})(?:M\.|(?:{one_of(TITLES - {'M'})})(?!\w)\.?)"
PERSON = rf"""(?<!\w)(?:
        (?:{TITLE}[ ])+{BETWEEN}{WORD}(?:[ ]{BETWEEN}{WORD})?
      | {NAME}(?:[ -]{NAME})*[ ]{BETWEEN}{WORD})"""
# With a country code, any grouping of 8 to 15 digits; without one, the groupings of the corpus languages.
PHONE = r"""
    (?<![\w.+])(?:\+|00)[1-9](?:[ ./()-]{0,3}\d){7,14}(?![\w-])
  | (?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])
  | (?<![\w.,+-])(?:
        [2-9]\d{9}                                                     # North America, without separators
      | 0[1-9](?:[ .-]?\d\d){4}                                        # France
      | (?=(?:\D{0,3}\d){8})(?:\(0[1-9]\d{1,4}\)[ ]?|0[1-9]\d{1,4}(?:[ ]?[/-][ ]?|[ ]))\d{2,8}(?:[ -]\d{1,6}){0,3}
      | 0[1-9]\d{8,10}                                                 # Germany, with separators and without
      | [6-9]\d\d(?:[ .-]?\d\d){3} | [89]\d[ .-]\d{3}(?:[ .-]\d\d){2}    # Spain
    )(?![\w-]|[.,]\d)"""
# The country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[1-9]\d\d)|0|")

FOUND = re.compile(rf"""
    (?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{{2,}})
  | (?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))
  | (?P<card>(?<![\w.-])\d{{4}}(?:[ -]?\d{{4}}){{2}}[ -]?\d{{3,4}}(?![\w-]))
  | (?P<number>(?<![\w-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))
  | (?P<phone>{PHONE})
  | (?P<person>{PERSON})
""", re.X)
# Every kind but a person holds one of these; most texts are then left without a full search.
HINT = re.compile(rf"@|\d[ ./()-]{{0,3}}\d|(?<!\w)(?:{TITLE}|{NAME})[ -]")


def permuted(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed permutation of all tuples below ``sizes``.

    The places are dealt to two halves; in turn each half is shifted by a
    keyed digest of the other, which can be undone step by step.
    """
    values = list(values)
    for turn in range(ROUNDS):
        fixed = ",".join(map(str, values[turn % 2::2]))
        places = range(1 - turn % 2, len(values), 2)
        digest = hashlib.blake2b(f"{turn}:{sizes}:{fixed}".encode(), key=key, digest_size=64).digest()
        stream = int.from_bytes(digest, "big")
        for place in places:
            if stream < 1 << 64:
                digest = hashlib.blake2b(digest, key=key, digest_size=64).digest()
                stream = int.from_bytes(digest, "big")
            stream, shift = divmod(stream, sizes[place])
            values[place] = (values[place] + shift) % sizes[place]
    return values


def letters(text: str, key: bytes) -> str:
    """``text`` with all its digits and letters permuted within their classes."""
    at = [i for i, c in enumerate(text) if c in CLASS_OF]
    classes = [CLASS_OF[text[i]] for i in at]
    out = list(text)
    for i, (group, _), new in zip(at, classes, permuted([n for _, n in classes], [len(g) for g, _ in classes], key)):
        out[i] = group[new]
    return "".join(out)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def card(text: str, key: bytes) -> str:
    """Another card number; its check digit is right exactly if the given one's is.

    The permutation is repeated until that holds, which is a permutation of
    either kind of number in itself.
    """
    digits = re.sub(r"\D", "", text)
    right, new = luhn(digits), letters(digits, key)
    while luhn(new) != right:
        new = letters(new, key)
    each = iter(new)
    return re.sub(r"\d", lambda _: next(each), text)


def phone(text: str, key: bytes) -> str:
    """Another number under the same country code or leading zero, in the same format."""
    code = COUNTRY.match(text)[0]
    each = iter(letters(re.sub(r"\D", "", text[len(code):]), key))
    return code + re.sub(r"\d", lambda _: next(each), text[len(code):])


def address(text: str, key: bytes) -> str:
    return ".".join(map(str, permuted([int(x) for x in text.split(".")], [256] * 4, key)))


def email(text: str, key: bytes) -> str:
    """Another address; case doesn't matter, and the top-level domain stays."""
    name, _, top = text.lower().rpartition(".")
    return f"{letters(name, key)}.{top}"


def person(text: str, key: bytes) -> str:
    """Titles and particles kept; each name is replaced by itself, so short and full forms still agree."""
    return LETTERS.sub(lambda m: m[0] if m[0] in TITLES or m[0][0].islower() else name(m[0], key), text)


@lru_cache(maxsize=64)
def next_names(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """For each name of a list the one that follows it in a keyed order, so none stands for itself."""
    order = sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key, digest_size=16).digest())
    return dict(zip(order, [*order[1:], order[0]]))


def name(word: str, key: bytes) -> str:
    """Another name, in the same case: EMMA and Emma get one name.

    Listed names permute among themselves. Others are permuted until the result
    isn't a listed name, so the two kinds never get the same surrogate.
    """
    if word.isupper() and len(word) > 1:
        return name(word.capitalize(), key).upper() if word != word.capitalize() else letters(word, key)
    if word in NAMES:
        return next_names(NAMES[word], key)[word]
    new = letters(word, key)
    while new in NAMES:
        new = letters(new, key)
    return new


def name_parts(text: str) -> set[str]:
    """The names in a person's full name, without titles, particles and initials."""
    return {w for w in LETTERS.findall(text) if len(w) > 1 and w not in TITLES and not w[0].islower()}


RULES: dict[str, Callable[[str, bytes], str]] = {
    "email": email, "ip": address, "card": card, "number": letters, "phone": phone, "person": person}


def replaced(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """``text`` with surrogates, and what was replaced: (kind, value, surrogate).

    Parts of a person's name are replaced wherever they stand alone in the text,
    also in capitals. In small letters they could be ordinary words; there they
    are replaced where two of them follow each other.
    """
    if not HINT.search(text):
        return text, []
    found: list[tuple[str, str, str]] = []

    def swap(kind: str, value: str) -> str:
        new = RULES[kind](value, hashlib.blake2b(key + kind.encode()).digest())
        if new != value:
            found.append((kind, value, new))
        return new

    matches = list(FOUND.finditer(text))
    parts = set().union(*(name_parts(m[0]) for m in matches if m.lastgroup == "person"))
    parts |= {p.upper() for p in parts}
    small = "|".join(map(re.escape, sorted({p.lower() for p in parts}, key=len, reverse=True)))
    both = re.compile(rf"(?<!\w)(?:{small})(?:[ -](?:{small}))+(?!\w)") if parts else None
    alone = lambda m: swap("person", m[0]) if m[0] in parts else m[0]
    written_small = lambda m: swap("person", m[0].title()).lower()
    out, at = [], 0
    for match in [*matches, None]:
        between = text[at:match.start() if match else len(text)]
        out.append(both.sub(written_small, LETTERS.sub(alone, between)) if parts else between)
        if match:
            out.append(swap(match.lastgroup, match[0]))
            at = match.end()
    return "".join(out), found


def pseudonymized(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, ``text`` with surrogates and the ``entities`` (kind, value, surrogate) replaced."""
    secret = hashlib.blake2b(key.encode()).digest()

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(None, []) if t is None else replaced(t, secret) for t in batch.column(1).to_pylist()]
            entities = [[{"kind": k, "value": v, "surrogate": s} for k, v, s in found] for _, found in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in rows], pa.string()), pa.array(entities, kinds)],
                names=["doc_id", "text", "entities"])

    kinds = pa.list_(pa.struct([(name, pa.string()) for name in ("kind", "value", "surrogate")]))
    return documents.select("doc_id", "text").mapInArrow(
        swap, f"doc_id {dict(documents.dtypes)['doc_id']}, text string, "
              "entities array<struct<kind: string, value: string, surrogate: string>>")


def colliding_surrogates(entities: DataFrame) -> DataFrame:
    """Surrogates in ``entities`` (kind, value, surrogate) that stand for different values.

    Formats of one value, such as a phone number with other separators, count as one value.
    """
    plain = lambda c: F.lower(F.regexp_replace(c, r"[ ().-]", ""))
    return (entities.select("kind", plain("value").alias("value"), plain("surrogate").alias("surrogate")).distinct()
            .groupBy("kind", "surrogate").agg(F.count("*").alias("values")).where("values > 1"))


def surrogate_texts(spark: SparkSession, folder: str, key: str = KEY) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many were put in.

    A null text stays null; texts without personal data stay as they are.
    Repeated rows get equal results. Should two values get the same surrogate
    anywhere in the corpus, all are dealt anew under another key.
    """
    documents = read(spark, folder, "documents")
    for attempt in range(MOST_ATTEMPTS):
        rows = stage(pseudonymized(documents, key + "+" * attempt), "surrogates")
        if colliding_surrogates(rows.select(F.explode("entities").alias("e")).select("e.*")).isEmpty():
            break
    else:
        raise ValueError("different values keep getting the same surrogate")
    return rows.select(
        "doc_id", "text", F.size("entities").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("entities", lambda e: e["kind"]))), ",").alias("kinds"))
