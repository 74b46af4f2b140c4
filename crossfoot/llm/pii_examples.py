"""Generate synthetic labelled sentences to fit a PII detector when no labelled text is available.

Every value is randomly generated from a template and is not real PII. In a template, ``#`` is a
digit, ``~`` a lowercase letter, ``^`` an uppercase letter, ``%`` a hexadecimal digit, ``&`` an
uppercase letter or digit and ``*`` any letter or digit. A name in braces is sampled from a word list.

The values are inserted into passages from the target corpus. Those passages also serve as negative
examples, so that the model learns what ordinary text in the corpus looks like.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.frames import create_literal_df, with_computed_once
from crossfoot.llm import pii_words as words
from crossfoot.llm.expressions import coalesce_to_empty

MAX_PASSAGES = 1_000
_SURROUNDING_WORDS = 8
_ALPHABETS = {
    "#": digits,
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "&": ascii_uppercase + digits,
    "*": ascii_letters + digits,
}
_WORDS = {
    "given": words.GIVEN_NAMES,
    "title": words.TITLES,
    "greeting": words.GREETINGS,
    "thing": words.THINGS,
    "street": words.STREETS,
    "way": words.AMBIGUOUS_STREETS,
    "month": "January|Feb|April|May|August|Sept.|December|Oktober|février|juin|enero|noviembre",
    "word": "^~~|^~~~~|^~~~~~|^~~~~~~~|^~~~~~~~~~~",
}
_OPENINGS = (
    "",
    "as we said,",
    "the rest of it was",
    "Thanks again.",
    "und dann noch",
    "voici donc",
    "por favor",
    "see below\n",
)
_CLOSINGS = (
    "",
    ".",
    ", thanks",
    " and so on",
    "\n",
    " und mehr",
    "; merci",
    " or ask me later.",
)
# Text that may appear between a cue and its value.
_CONNECTORS = (
    " ",
    " ",
    ": ",
    " is ",
    " no. ",
    " us at ",
    " (new) ",
    '": "',
    " should now read ",
)
_CONNECTORS += (" ist ", " au ", " el ", " as given to us is ")
_UNAMBIGUOUS_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "(0##) ######",
)
_UNAMBIGUOUS_PHONES += (
    "0#### ######",
    "0## #### ####",
    "0### #######",
    "0##/#######",
    "0#.##.##.##.##",
)
_AMBIGUOUS_NUMBERS = (
    "#" * 9,
    "#" * 10,
    "0" + "#" * 10,
    "6## ### ###",
    "###-####",
    "5## ### ####",
)
_DATES = (
    "1#.0#.19##",
    "0#/2#/19##",
    "19##-0#-1#",
    "#.#.20##",
    "1#/0#/##",
    "{month} 1#, 19##",
)
_DATES += (
    "# {month} 19##",
    "2#. {month} 20##",
    "#th of {month} 19##",
    "1# de {month} de 19##",
)
_IDENTITIES = ("^^ ## ## ## A", "########^", "^#######", "^^########", "4# ### ### ###")
_NAMES = ("{word} {word}", "{word} {word}", "{word} ^. {word}", "{word} {word} {word}")
_AMBIGUOUS_ADDRESSES = ("# {word} {way}", "### {word} {way}", "{word}platz ##")
_SECRETS = (
    "%" * 18,
    "%" * 32,
    "%" * 40,
    "*" * 12,
    "*" * 24,
    "*" * 40,
    "^~~~~~##!",
    "~~~~~~#",
)
_SECRETS += ("&" * 40, "{word}-###", "~~~~~~####", "~#~~#^~##", "~~~~#~~~~~#~~~")


class TemplateFamily(NamedTuple):
    """Templates for a prefix (``leads``), a value (``shapes``) and a suffix (``trails``).

    The value is labelled as PII of each of the ``kinds``. A family with no kinds produces negative
    examples.
    """

    kinds: tuple[str, ...]
    leads: tuple[str, ...]
    shapes: tuple[str, ...]
    trails: tuple[str, ...] = ("",)


def _build_cue_phrases(
    cues: str, connectors: Sequence[str] = _CONNECTORS
) -> tuple[str, ...]:
    return tuple(cue + connector for cue in cues.split("|") for connector in connectors)


_NON_PII_PREFIXES = (
    "#",
    *_build_cue_phrases(
        "order|Invoice|ISBN|serial|tracking|Rechnung|pedido|call about item"
    ),
)
_PHONE_PREFIXES = _build_cue_phrases(
    "call|Tel.|phone|mobile|Fax|dial|my number|Handy|téléphone|móvil"
)
_NAME_PREFIXES = _build_cue_phrases(
    "{title}|{title}.|{greeting}|Name:|her name is|I am|signed by|Kind regards,|patient|me llamo",
    [" "],
)
TEMPLATE_FAMILIES = (
    TemplateFamily(
        ("spelled_email",),
        ("", "email ", "write to ", "Kontakt ", "reach me "),
        (
            "~~~~ at ~~~~~~ dot com",
            "~~~.~~~~~ [at] ~~~~~ [dot] org",
            "~~~~##(at)~~~~~~.de",
            "~~~~~[at]~~~~.~~~~~.fr",
            "~~~~~~ at ~~~~ dot ~~~~~ dot edu",
        ),
    ),
    TemplateFamily(
        (),
        ("",),
        ("look at the dot above", "~~~~ at ~~~ dot ~~~~~", "~~ at ~~~~ dot ~~~~"),
    ),
    TemplateFamily(("local_phone",), ("",), _UNAMBIGUOUS_PHONES),
    TemplateFamily(("local_phone",), _PHONE_PREFIXES, _UNAMBIGUOUS_PHONES),
    TemplateFamily(("local_phone",), _PHONE_PREFIXES, _AMBIGUOUS_NUMBERS),
    TemplateFamily((), ("",), (*_AMBIGUOUS_NUMBERS, *_IDENTITIES)),
    TemplateFamily((), _NON_PII_PREFIXES, (*_AMBIGUOUS_NUMBERS, *_IDENTITIES)),
    TemplateFamily(
        (), _NON_PII_PREFIXES, ("###-###-####", "###-##-####", "978-#-###-#####-#")
    ),
    TemplateFamily(
        (),
        ("", "", "total ", "version ", "about "),
        (
            "# ### ###",
            "#.###.###",
            "19##-20##",
            "#.#######",
            "## ## ## ##",
            "1##.1##.##.##",
        ),
    ),
    TemplateFamily(
        (), ("", "", "call ", "Fax: "), ("#" * 16, "#### #### #### ####", "#" * 22)
    ),
    TemplateFamily(
        ("ipv6",),
        ("", "IP ", "client ", "from "),
        ("2001:db8:%%%%:%%%%:%%:%%%%:%%%:%%%%", "2001:db8::%%%%", "2001:db8:%%::%%%:%"),
    ),
    TemplateFamily(
        (), ("", "from ", "at "), ("1#:3#:2#", "#:#:#", "0#:1#:2#:###", "abc::def::add")
    ),
    TemplateFamily(("national_id",), ("",), ("1##-1#-1###", "4##-5#-2###")),
    TemplateFamily(
        ("national_id",),
        _build_cue_phrases("SSN|social security|tax id|passport|Ausweis|passeport|NIF"),
        (
            "1##-##-####",
            "4## ## ####",
            "#########",
            "2 ## ## ## ### ### ##",
            *_IDENTITIES,
        ),
    ),
    TemplateFamily(
        ("iban",),
        ("", "", "IBAN ", "account ", "Konto "),
        (
            "DE?? #### #### #### #### ##",
            "FR??" + "#" * 23,
            "GB?? ^^^^ #### #### #### ##",
        ),
    ),
    TemplateFamily(
        (),
        ("", *_NON_PII_PREFIXES),
        ("^^00" + "#" * 14, "^^00 &&&& &&&& &&&&", "DE00" + " ####" * 4),
    ),
    TemplateFamily(
        ("birth_date",),
        _build_cue_phrases(
            "born|born on|birth date|DOB|geboren am|né le|fecha de nacimiento"
        ),
        _DATES,
    ),
    TemplateFamily(
        ("birth_date",),
        ("am ", ""),
        _DATES,
        (" geboren", " dort geboren", " is my birthday"),
    ),
    TemplateFamily((), ("",), _DATES),
    TemplateFamily(
        (), ("", "on ", "updated ", "published: ", "am ", "le ", "call on "), _DATES
    ),
    TemplateFamily(
        ("credential", "access_key"),
        (
            "password=",
            "password: ",
            'token = "',
            "api_key=",
            '"secret": "',
            "pwd='",
            "Passwort: ",
        ),
        _SECRETS,
    ),
    TemplateFamily(
        ("credential", "access_key"),
        (
            "my password is ",
            "set the password to ",
            "PASSWD=",
            'TOKEN = "',
            "contraseña: ",
        ),
        _SECRETS,
    ),
    TemplateFamily(
        (),
        ("the password is ", "a password to ", "Passwort ist "),
        ("~~~~~~", "~~~~~~~~~"),
    ),
    TemplateFamily(
        (),
        ("commit ", "sha256: ", "checksum=", "id=", 'etag = "', "", "/files/"),
        _SECRETS,
    ),
    TemplateFamily(
        (),
        ("Note: ", "name=", "color = '", "password: ", "key: ", "token = ", "https:"),
        ("~~~~~~~~", "^~~~~~~", "~~~~~~~~~~~.", "//~~~~~~~.org/~~~~", "get_~~~~~()"),
    ),
    TemplateFamily(
        ("access_key", "credential"),
        ("", "", "use ", "key "),
        (
            "AKIA" + "&" * 15 + "#",
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
            "xoxb-####-" + "*" * 24,
        ),
    ),
    TemplateFamily(
        ("access_key",), ("Bearer ", "API key ", "access token "), ("%" * 32, "*" * 24)
    ),
    TemplateFamily(
        (),
        ("", "uuid ", "see "),
        (
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            "~~~~-~~~~~-~~~~~~-~~~-20##",
            "~" * 24 + " #",
        ),
    ),
    TemplateFamily(
        ("person_name",),
        ("", "", "with ", "Dear "),
        (
            "{given} {word}",
            "{given} {word}",
            "{given} ^. {word}",
            "{given} {word}-{word}",
        ),
    ),
    TemplateFamily(("person_name",), _NAME_PREFIXES, _NAMES),
    TemplateFamily(("person_name",), ("{title} ", "{title}. "), ("{word}",)),
    TemplateFamily(
        (), ("", "the ", "in ", "a friend told us about ", "I am staying in "), _NAMES
    ),
    TemplateFamily((), ("", "{greeting} "), ("{given} {thing}", "{word} {thing}")),
    TemplateFamily(
        ("street_address",),
        ("", "", "at ", "address: "),
        (
            "## {word} {street}",
            "#### {word} {word} {street}, Flat #",
            "### {word} {way}, {word}, ^^ #####",
            "{word}straße ##, ##### {word}",
            "{word}gasse #",
            "## avenue de la {word}",
            "Paseo de {word} ##",
        ),
    ),
    TemplateFamily(
        ("street_address",),
        _build_cue_phrases("lives|address|ship it|wohnhaft"),
        _AMBIGUOUS_ADDRESSES,
    ),
    TemplateFamily((), ("", "the ", "about "), _AMBIGUOUS_ADDRESSES),
)


def generate_synthetic_examples(
    spark: SparkSession,
    per_family: int = 150,
    seed: int = 0,
    passages: Sequence[str] = (),
) -> DataFrame:
    """Return synthetic sentences as ``text``, with their labelled PII ``spans``.

    About half take their context from ``passages``. Each passage is also a negative example.
    """
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    sentences = _generate_sentences(random.Random(seed), per_family, passages)
    return create_literal_df(
        spark, [*sentences, *((passage, []) for passage in passages)], schema
    )


def sample_pii_free_passages(
    documents: DataFrame, count: int = MAX_PASSAGES
) -> list[str]:
    """Sample at most ``count`` short passages that show no sign of PII.

    Texts are sampled by hash, so the result does not depend on the partitioning.
    """
    text = coalesce_to_empty("text")
    sampled = documents.filter(
        F.pmod(F.xxhash64(text), F.lit(max(1, documents.count()))) < count
    )
    passage = F.regexp_extract(text, r"(?<!\S)[^0-9@=:(\[]{40,240}(?!\S)", 0)
    pii_pattern = rf"(?<!\p{{L}})(?:dot|{words.GIVEN_NAMES}|(?iu:{words.NAME_CUES})){words.WORD_END}"
    passages = (
        with_computed_once(sampled.select("text"), "passage", passage)
        .filter((F.col("passage") != "") & ~F.col("passage").rlike(pii_pattern))
        .select("passage")
        .distinct()
        .orderBy(F.xxhash64("passage"))
    )
    return [row.passage for row in passages.take(count)]


def _generate_sentences(
    rng: random.Random, per_family: int, passages: Sequence[str]
) -> Iterator[tuple[str, list[dict]]]:
    for kinds, prefixes, templates, suffixes in TEMPLATE_FAMILIES * per_family:
        opening, closing = _sample_context(rng, passages)
        before = (
            f"{opening} {_fill_word_placeholders(rng.choice(prefixes), rng)}".lstrip()
        )
        template = _fill_word_placeholders(rng.choice(templates), rng)
        characters = (rng.choice(_ALPHABETS.get(symbol, symbol)) for symbol in template)
        value = _with_check_digits("".join(characters))
        offsets = {"start": len(before), "end": len(before) + len(value)}
        quote = before[-1:] if before.endswith(('"', "'")) else ""
        text = before + value + quote + rng.choice(suffixes) + closing
        yield text, [{"kind": kind, **offsets} for kind in kinds]


def _sample_context(rng: random.Random, passages: Sequence[str]) -> tuple[str, str]:
    if not passages or rng.random() < 0.5:
        return rng.choice(_OPENINGS), rng.choice(_CLOSINGS)
    tokens = rng.choice(passages).split(" ")
    split = rng.randrange(len(tokens))
    before = tokens[:split][-_SURROUNDING_WORDS:]
    after = tokens[split:][:_SURROUNDING_WORDS]
    return " ".join(before), " " + " ".join(after)


def _fill_word_placeholders(template: str, rng: random.Random) -> str:
    return re.sub(
        r"\{(\w+)\}", lambda match: rng.choice(_WORDS[match[1]].split("|")), template
    )


def _with_check_digits(value: str) -> str:
    """Replace the ``??`` placeholder in an IBAN with valid check digits."""
    if "??" not in value:
        return value
    rearranged = (value[4:] + value[:2] + "00").replace(" ", "")
    remainder = int("".join(str(int(character, 36)) for character in rearranged)) % 97
    return value.replace("??", f"{98 - remainder:02}")
