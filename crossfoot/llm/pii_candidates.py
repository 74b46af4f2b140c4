"""Generate candidate PII spans and extract numeric features from their format and context.

Patterns use possessive quantifiers and are anchored to the start of a character run. They match the
same text as their plain forms, but in linear time and without recursion on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossfoot.llm import pii_words as words
from crossfoot.llm.expressions import let, exclusive_scan

_CHARS_BEFORE = 48
_CHARS_AFTER = 24
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?+\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_GIVEN_NAME = f"(?:{words.GIVEN_NAMES}){words.WORD_END}"
_NEXT_NAME = rf" (?:\p{{Lu}}\. |(?:van der|van|von|de la|del|de|da|di) )?{_CAPITALISED}"
# Multiple capitalised words, or one after a title, excluding a greeting or other leading word.
_NAME = (
    r"(?=\p{Lu})(?<![\p{L}\p{N}])"
    rf"(?:(?={_CAPITALISED}{_NEXT_NAME})|(?<=(?:{words.TITLES})\.? ))"
    rf"(?!(?:{words.TITLES}|{words.GREETINGS}){words.WORD_END})"
    rf"(?:(?={_GIVEN_NAME})|(?!{_CAPITALISED} {_GIVEN_NAME}{_NEXT_NAME}))"
    rf"{_CAPITALISED}(?:{_NEXT_NAME}){{0,3}}+"
)
_PLACE = (
    rf"(?:de la |de l'|d'|del |des |du |de )?{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}"
)
_HOUSE_NUMBER = r"[0-9]{1,5}[A-Za-z]?(?!\w)"
_STREET_FORMS = (
    rf"{_HOUSE_NUMBER} (?:{_CAPITALISED} ){{1,3}}(?:{words.STREETS}|{words.AMBIGUOUS_STREETS})(?!\w)",
    rf"{_HOUSE_NUMBER}(?: bis)?,? (?iu:{words.FRENCH_STREETS}) {_PLACE}",
    rf"\p{{Lu}}[\p{{L}}-]{{2,40}} ?(?iu:{words.GERMAN_STREETS}|platz) {_HOUSE_NUMBER}",
    rf"(?i:{words.SPANISH_STREETS}) {_PLACE},? {_HOUSE_NUMBER}",
)
_TOWN = rf"[0-9]{{4,5}} {_PLACE}|{_PLACE},? [A-Z]{{1,2}}(?: [0-9]{{5}}|[0-9]\w? [0-9][A-Z]{{2}})"
_ADDRESS = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_STREET_FORMS)})"
    rf"(?:,? (?:Apt|Apartment|Flat|Suite|Unit)\.? \w{{1,5}})?(?:, (?:{_TOWN}))?"
)
_UNAMBIGUOUS_STREET = (
    f"(?<!Wall) (?:{words.STREETS}){words.WORD_END}|, "
    f"|(?iu:{words.GERMAN_STREETS}|{words.FRENCH_STREETS}|{words.SPANISH_STREETS}) "
)
_MONTH = rf"(?iu:{words.MONTHS})\p{{L}}{{0,7}}+\.?"
_DAY = r"[0-9]{1,2}(?:st|nd|rd|th|er|\.)?"
_DATE_FORMS = (
    r"[0-9]{1,2}[./-][0-9]{1,2}[./-](?:[0-9]{2}){1,2}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    rf"{_DAY} (?:of |de )?{_MONTH},? (?:de )?[0-9]{{4}}",
    rf"{_MONTH} {_DAY},? [0-9]{{4}}",
)
# US, UK, French, German and Spanish national ID numbers, followed by passport numbers.
_IDENTITY_FORMS = (
    r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}",
    r"[A-Z]{2}(?: ?[0-9]{2}){3} ?[A-D]",
    r"[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2}(?: ?[0-9]{2})?",
    r"[0-9]{2}(?: ?[0-9]{3}){3}",
    r"[XYZ]?[0-9]{7,8}-?[A-Z]",
    r"[A-Z]{1,2}[0-9]{6,9}",
)
_ASSIGNMENT_PREFIX = (
    r"[=:] ?|(?:asswor[dt]|passe|passphrase|ontraseña) (?:is|was|to|ist|est|es) "
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of one ``kind`` from a pattern's leftmost non-overlapping matches.

    The pattern only runs on texts that contain one of the ``hints``, or a digit if there are no
    hints. ``cues`` are context keywords for this kind of PII. If the generator is ``decisive``, any
    match that passes the ``valid`` check is treated as PII. Otherwise the check is just another
    model feature, and the generator must define cues.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    cues: str | None = None
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    decisive: bool = False


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return F.when(
        F.length(_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _has_phone_format(value: Column) -> Column:
    """Check for a North American number, or 9 to 12 grouped digits with a trunk prefix."""
    is_north_american = value.rlike(r"^\(?[0-9]{3}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}$")
    has_trunk_prefix = value.rlike(r"^\(?0[0-9]{1,4}[ )./-]")
    return is_north_american | (
        has_trunk_prefix & F.length(_digits(value)).between(9, 12)
    )


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: 1 mod 97 with the first four characters moved to the end."""
    rearranged = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        F.regexp_extract_all(rearranged, F.lit("[A-Z0-9]"), 0),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number) % 97,
        lambda remainder: remainder == 1,
    )


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hints=("@",),
        decisive=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        decisive=True,
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", valid=_is_card, decisive=True),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hints=("+",),
        valid=lambda value: F.length(_digits(value)).between(9, 15),
        decisive=True,
    ),
    CandidateGenerator(
        "spelled_email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        hints=("[at]", "(at)", "[dot]", "(dot)", " dot "),
        cues=words.EMAIL_CUES,
        valid=lambda value: value.rlike(
            r"dot[\])]? ?(?:com|org|net|edu|gov|io|de|fr|es|uk)$"
        ),
    ),
    CandidateGenerator(
        "local_phone",
        r"[(0-9](?<![\w+)].)(?<![0-9)][ ./-].)(?<![0-9] \(.)(?:[ ()./-]{0,2}[0-9]){6,}+",
        cues=words.PHONE_CUES,
        valid=_has_phone_format,
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,}+(?!\w)",
        hints=(":",),
        cues=words.HOST_CUES,
        valid=lambda value: value.contains("::")
        | (F.regexp_count(value, F.lit(":")) == 7),
    ),
    CandidateGenerator(
        "national_id",
        rf"(?=[0-9A-Z])(?<![\w-])(?:{'|'.join(_IDENTITY_FORMS)})(?![\w-])",
        cues=words.IDENTITY_CUES,
        valid=lambda value: value.rlike(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        cues=words.ACCOUNT_CUES,
        valid=_is_iban,
    ),
    CandidateGenerator(
        "birth_date",
        rf"(?<![\w./-])(?:{'|'.join(_DATE_FORMS)})(?![./-]?\w)",
        cues=words.BIRTH_CUES,
    ),
    CandidateGenerator(
        "credential",
        rf"""[^\s"'=:,;](?<=[=: "'].)(?<=(?:{_ASSIGNMENT_PREFIX})["']?.)(?<!:/)[^\s"',;]{{5,}}+""",
        hints=("=", ":", "asswor", "passe ", "passphrase", "ontraseña"),
        cues=rf"(?:{words.SECRET_CUES})(?=(?: (?:is|was|to|ist|est|es))?\W{{1,6}}\z)",
        valid=lambda value: ~value.rlike(r"^(?:\p{Lu}?[\p{Ll}_]+(?:\W|\(\))?$|//)"),
    ),
    CandidateGenerator(
        "access_key",
        r"\w(?<![\w-].)[\w-]{19,}+",
        cues=words.KEY_CUES,
        valid=lambda value: value.rlike(
            r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[pousr]_|xox[abp]-|sk[-_])"
        ),
    ),
    CandidateGenerator(
        "person_name",
        _NAME,
        hints=(" ",),
        cues=words.NAME_CUES,
        valid=lambda value: value.rlike(f"^{_GIVEN_NAME}"),
    ),
    CandidateGenerator(
        "street_address",
        _ADDRESS,
        cues=words.ADDRESS_CUES,
        valid=lambda value: value.rlike(_UNAMBIGUOUS_STREET),
    ),
)
KINDS = tuple(generator.kind for generator in GENERATORS)


def generate_candidates(text: Column) -> Column:
    """Return a text's candidate spans: ``generator`` (its index), ``start`` and ``end`` in code
    points, ``valid`` and ``features``. Candidates from different generators may overlap.
    """

    def search(
        generator_id: int, generator: CandidateGenerator, has_digit: Column
    ) -> Column:
        has_hint = F.array_contains(
            F.array(*(text.contains(hint) for hint in generator.hints)), True
        )
        matches = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
        return let(
            F.when(has_hint if generator.hints else has_digit, matches),
            lambda values: F.when(
                F.size(values) > 0,
                F.struct(
                    F.lit(generator_id).alias("generator"),
                    values.alias("found"),
                    F.split(text, generator.pattern).alias("gaps"),
                ),
            ),
        )

    search_results = let(
        text.rlike("[0-9]"),
        lambda has_digit: F.array(
            *(search(*entry, has_digit) for entry in enumerate(GENERATORS))
        ),
    )
    return F.flatten(F.transform(F.array_compact(search_results), _locate_matches))


def is_decisive(generator_id: Column) -> Column:
    """Return whether a generator relies on validation alone, so its candidates have no features."""
    return F.lit([generator.decisive for generator in GENERATORS])[generator_id]


def _locate_matches(search: Column) -> Column:
    """Build a candidate per match, deriving its offsets from preceding match and gap lengths."""
    matches, gaps = search.found, search.gaps
    lengths = F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))

    def build_candidate(offset: Column, i: Column) -> Column:
        start = offset + F.length(gaps[i])
        value = matches[i]
        context = F.struct(
            _context_before(gaps[i]).alias("before"),
            _context_after(gaps[i + 1]).alias("after"),
        )

        def build_struct(valid: Column) -> Column:
            features = let(
                context,
                lambda ctx: _extract_features(search.generator, value, valid, ctx),
            )
            return F.struct(
                search.generator.alias("generator"),
                start.alias("start"),
                (start + F.length(value)).alias("end"),
                valid.alias("valid"),
                F.when(~is_decisive(search.generator), features).alias("features"),
            )

        return let(
            _dispatch_by_generator(search.generator, lambda gen: gen.valid(value)),
            build_struct,
        )

    return F.transform(
        exclusive_scan(lengths, lambda acc, length: acc + length), build_candidate
    )


def _context_before(gap: Column) -> Column:
    """Return a candidate's left context within its sentence, lowercased, with a trailing space."""
    window = F.right(gap, F.lit(_CHARS_BEFORE))
    sentence = F.regexp_replace(window, r"(?s)\A.*[.!?]\s+(?=\p{Lu}\p{L}* )", "")
    return F.concat(F.lower(sentence), F.lit(" "))


def _context_after(gap: Column) -> Column:
    return F.lower(
        F.regexp_replace(F.left(gap, F.lit(_CHARS_AFTER)), r"(?s)(?:[.!?,;] |\n).*", "")
    )


def _text_since_cue(before: Column, cues: str) -> Column:
    """Return the text between the last cue and the candidate; empty only if no cue matches."""
    return F.regexp_extract(before, rf"(?s)\A.*(?<!\p{{L}})(?:{cues})\p{{L}}*+(.+)", 1)


def _extract_features(
    generator_id: Column, value: Column, valid: Column, context: Column
) -> Column:
    before, after = context.before, context.after
    pii_cue_gap = _dispatch_by_cues(
        generator_id, lambda cues: _text_since_cue(before, cues)
    )
    gaps = F.array(pii_cue_gap, _text_since_cue(before, words.NON_PII_CUES))
    patterns = (
        "[0-9]",
        "[0-9]+",
        "[a-z]",
        "[A-Z]",
        "[g-zG-Z]",
        r"[\[(]",
        " ",
        "-",
        r"\.",
        ":",
        "/",
    )
    features = [
        *(
            generator_id == i
            for i, generator in enumerate(GENERATORS)
            if not generator.decisive
        ),
        valid,
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in patterns),
        value.rlike(r"^\(?0"),
        value.rlike(f"(?:{words.THINGS}){words.WORD_END}"),
        _dispatch_by_cues(
            generator_id, lambda cues: after.rlike(rf"(?<!\p{{L}})(?:{cues})")
        ),
        before.rlike(r"[/#$€] \z"),
        after.rlike(r"^(?:/|[.,]\w| ?[€%])"),
    ]
    cue_distances = let(
        F.transform(
            gaps, lambda gap: F.when(gap != "", F.length(gap)).otherwise(_CHARS_BEFORE)
        ),
        lambda distances: F.array_append(
            distances, (distances[0] < distances[1]).cast("int")
        ),
    )
    return F.concat(
        F.array(*(feature.cast("int") for feature in features)), cue_distances
    )


def _dispatch_by_cues(generator_id: Column, value: Callable[[str], Column]) -> Column:
    indexed_cues = (
        (i, generator.cues) for i, generator in enumerate(GENERATORS) if generator.cues
    )
    return F.coalesce(
        *(F.when(generator_id == i, value(cues)) for i, cues in indexed_cues)
    )


def _dispatch_by_generator(
    generator_id: Column, value: Callable[[CandidateGenerator], Column]
) -> Column:
    return F.coalesce(
        *(F.when(generator_id == i, value(gen)) for i, gen in enumerate(GENERATORS))
    )
