"""Personal data (PII) entity types, each with a pattern that generates candidate spans and labelers that vote on them.

Labelers read the columns ``match``, ``before`` and ``after``. Regex labelers validate a span's format or checksum,
gazetteer labelers look up its parts in lists, and context labelers inspect the surrounding text. Every pattern is
written to run in linear time without growing the stack, even on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.llm.columns import total
from crawlframe.llm.weak_supervision import Labeler

# Gazetteers. Entries are whitespace-separated and may be regex patterns.
TOP_LEVEL_DOMAINS = "at au be br ca ch cn com de edu es eu fr gov in info io it jp me mx net nl org pl ru se uk us"
ROLE_MAILBOXES = "abuse admin contact help info no-?reply office postmaster press sales support webmaster"
NON_ROUTABLE_NETWORKS = (
    r"0 10 127 169\.254 172\.(?:1[6-9]|2\d|3[01]) 192\.168 22[4-9] 2[3-5]\d"
)
CARD_ISSUER_PREFIXES = "2[2-7] 30[0-5] 3[4-8] 4 5[1-5] 6011 62 64[4-9] 65"
CALLING_CODES = "1 20 27 3[0-469] 351 353 4[013-9] 5[1-8] 6[0-6] 7 8[1246] 9[0-58]"
TOLL_FREE_CODES = "0800 800 833 844 855 866 877 888"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
STREET_TYPES = "Ave Avenue Blvd Boulevard Close Court Drive Lane Place Rd Road Square St Street Terrace Way"
MONTHS = "January February March April May June July August September October November December"
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra"
GIVEN_NAMES = """
    Ahmed Alejandro Alice Amelia Andrea Andreas Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Charlotte
    Christian Claire Daniel David Diego Elena Elizabeth Emily Emma Fatima Francisco François George Hannah Hans Isabel
    Isabelle James Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucas Lucía
    Luis Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nathalie Nicolas Oliver Olivia Patricia Paul Pedro
    Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
"""
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernández Fischer Garcia García González Hernandez Hoffmann
    Jackson Johnson Jones Khan Kim Kumar Lee Lefebvre Leroy Lopez López Martin Martinez Martínez Meyer Miller Moore
    Moreau Müller Nguyen Patel Pérez Petit Rodriguez Rodríguez Rossi Sánchez Schmidt Schneider Schulz Silva Singh Smith
    Taylor Thompson Wagner Wang Weber Williams Wilson Zhang
"""
NON_PERSON_WORDS = f"""
    Agency Airport Bank Center Centre City College Commons Company Corporation County Foundation Group Hospital Hotel
    Inc Institute Licen[cs]e Ltd Museum National Park Policy Press Public School Service Software States University
    {STREET_TYPES}
"""

# Context words that precede a phone number, a person's name, or a non-personal number.
PHONE_CUES = "call cell fax mobile phone tel tél telefon teléfono telephone téléphone"
NAME_CUES = "author contact dear hello hi name named nom nombre patient regards signed sincerely thanks"
NUMBER_CUES = "build invoice isbn item model order part ref release section serial sku ticket tracking version"

# Words that are capitalised only because they begin a sentence.
SENTENCE_OPENERS = "a an and ask at but by for from if in my on our the then this to when with yesterday"

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_CAPITALISED = rf"\p{{Lu}}\p{{Ll}}++(?:[-']?\p{{Lu}}\p{{Ll}}++)?+{_WORD_END}"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# List characters explicitly: Java tests character class ranges sequentially, but listed characters in a single lookup.
_MAILBOX = f"[{ascii_letters}{digits}._%+-]"
_TRIGGER_CHAR = rf"[{digits}@+(\[]"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. Its candidate spans are the leftmost, non-overlapping matches of the Java regex ``pattern``.

    A span that passes ``check`` is personal data regardless of how the ``labelers`` vote. Most types have no check.

    ``clue`` is an optional prefilter regex. It must match a substring that every match contains and that
    ``build_prefilter_text`` preserves intact. If set, only texts whose prefilter text matches it are searched for this
    type; otherwise all texts are searched.
    """

    name: str
    pattern: str
    labelers: tuple[Labeler, ...]
    check: Callable[[], Column] | None = None
    clue: str | None = None


def build_prefilter_text(text: Column | str) -> Column:
    """Extract each digit, ``@``, ``+``, ``(`` and ``[``, plus up to three following characters on the same line.

    Omitted text between the extracts is replaced with a newline. For ordinary prose, the result is very short.
    """
    return F.array_join(
        F.regexp_extract_all(
            text, F.lit(f"{_TRIGGER_CHAR}(?:.{{0,3}}{_TRIGGER_CHAR})*+.{{0,3}}"), 0
        ),
        "\n",
    )


def _any_of(entries: str) -> str:
    return f"(?:{'|'.join(entries.split())})"


def _format_labeler(
    validator: Callable[[], Column] | str, coverage: float = 0.98
) -> Labeler:
    return Labeler(
        "form",
        1,
        validator if callable(validator) else lambda: F.col("match").rlike(validator),
        coverage,
    )


def _positive_pattern_labeler(name: str, pattern: str, *priors: float) -> Labeler:
    return Labeler(name, 1, lambda: F.col("match").rlike(pattern), *priors)


def _negative_pattern_labeler(name: str, pattern: str) -> Labeler:
    return Labeler(name, -1, lambda: F.col("match").rlike(pattern), 0.2)


def _context_cue_labeler(
    cues: str, vote: int = 1, coverage: float = 0.4, reach: int = 2
) -> Labeler:
    """Build a labeler that fires when a cue word precedes the span with at most ``reach`` words in between."""
    pattern = rf"(?iu){_WORD_START}{_any_of(cues)}(?:\P{{L}}++\p{{L}}++){{0,{reach}}}\P{{L}}*+\z"
    return Labeler(
        "cue" if vote > 0 else "counter_cue",
        vote,
        lambda: F.col("before").rlike(pattern),
        coverage,
    )


def _is_embedded_in_token() -> Column:
    return F.col("before").rlike(r"[\p{L}\p{N}][/_.-]?\z") | F.col("after").rlike(
        r"\A[/_.-]?[\p{L}\p{N}]"
    )


def _extract_digits() -> Column:
    return F.regexp_replace("match", "[^0-9]+", "")


def _is_ip() -> Column:
    return F.col("match").rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


def _is_card() -> Column:
    def luhn_term(digit: Column, index_from_end: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_end % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = total(F.transform(F.split(F.reverse(_extract_digits()), ""), luhn_term))
    return F.when(
        F.length(_extract_digits()).between(14, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone() -> Column:
    return F.length(_extract_digits()).between(10, 15)


def _is_iban() -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace("match", F.lit(" ")), r"\A(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


_EMBEDDED_LABELER = Labeler("glued", -1, _is_embedded_in_token, 0.2)
_NUMBER_CUE_LABELER = _context_cue_labeler(NUMBER_CUES, vote=-1, coverage=0.5, reach=1)
_TITLE_PREFIX = rf"{_WORD_START}{_any_of(TITLES)}\.?\x20"
_NAME = rf"(?:{_CAPITALISED}(?:\x20{_CAPITALISED}){{1,2}}|(?<=(?=\p{{Lu}}){_TITLE_PREFIX}){_CAPITALISED})"

BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        (
            _format_labeler(r"\A[A-Za-z0-9].*\.[A-Za-z]{2,}\z"),
            _positive_pattern_labeler(
                "top_level_domain", rf"(?i)\.{_any_of(TOP_LEVEL_DOMAINS)}\z", 0.9
            ),
            _negative_pattern_labeler(
                "role_mailbox", rf"(?i)\A{_any_of(ROLE_MAILBOXES)}@"
            ),
            _context_cue_labeler("contact correo courriel email mail write"),
        ),
        lambda: F.lit(True),
        clue="@",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        (
            _format_labeler(_is_ip),
            _negative_pattern_labeler(
                "unrouted_network", rf"\A{_any_of(NON_ROUTABLE_NETWORKS)}\."
            ),
            _context_cue_labeler("address client from host ip"),
            _NUMBER_CUE_LABELER,
            _EMBEDDED_LABELER,
        ),
        _is_ip,
        clue=r"\d\.\d++\.\d++\.\d",
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        (
            _format_labeler(_is_card),
            _positive_pattern_labeler(
                "issuer",
                rf"\A(?={_any_of(CARD_ISSUER_PREFIXES)})(?:[0-9][\x20-]?){{13,19}}\z",
                0.9,
                0.3,
            ),
            _context_cue_labeler("amex card carte karte mastercard tarjeta visa"),
            _NUMBER_CUE_LABELER,
            _EMBEDDED_LABELER,
        ),
        _is_card,
        clue=r"\d[\x20-]?\d",
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        (
            _format_labeler(_is_phone, 0.9),
            _positive_pattern_labeler(
                "calling_code",
                rf"\A\+{_any_of(CALLING_CODES)}(?:\D*+\d){{7}}",
                0.9,
                0.3,
            ),
            _context_cue_labeler(PHONE_CUES),
            _EMBEDDED_LABELER,
        ),
        _is_phone,
        clue=r"\+\d",
    ),
)

ENTITY_TYPES = (
    *BASE_ENTITY_TYPES,
    EntityType(
        "spelled_email",
        rf"(?i)(?<!{_MAILBOX}){_MAILBOX}++\x20?[\[(]at[\])]\x20?[a-z0-9-]++"
        r"(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[a-z0-9-]++)++",
        (
            _positive_pattern_labeler(
                "top_level_domain", rf"(?i)\W{_any_of(TOP_LEVEL_DOMAINS)}\z", 0.9
            ),
            _negative_pattern_labeler(
                "role_mailbox", rf"(?i)\A{_any_of(ROLE_MAILBOXES)}[\x20\[(]"
            ),
            _context_cue_labeler("contact correo courriel email mail write"),
        ),
        clue=r"(?i)[\[(]at[\])]",
    ),
    EntityType(
        "local_phone",
        r"(?=[(\d])(?<!\d)(?:\(\d{2,4}\)\x20?|\d{2,4}[\x20.-])\d{3,4}[\x20.-]\d{4}(?![\x20-]?\d)",
        (
            _format_labeler(r"\A\(?(?:0|[2-9]\d\d\D++[2-9]\d\d\D)", 0.9),
            _negative_pattern_labeler(
                "toll_free", rf"\A\(?{_any_of(TOLL_FREE_CODES)}\D"
            ),
            _context_cue_labeler(PHONE_CUES),
            _NUMBER_CUE_LABELER,
            _EMBEDDED_LABELER,
        ),
        clue=r"\d{3}[\x20.-]\d{4}",
    ),
    EntityType(
        "national_id",
        r"\d(?<![\d-]\d)\d\d-\d\d-\d{4}(?![\d-])",
        (
            _format_labeler(r"\A(?!000|666|9)...-(?!00)..-(?!0000)"),
            _context_cue_labeler("insurance security ssn taxpayer"),
            _NUMBER_CUE_LABELER,
            _EMBEDDED_LABELER,
        ),
        clue=r"\d-\d\d-\d{4}",
    ),
    EntityType(
        "iban",
        rf"[A-Z](?<![A-Za-z0-9].)[A-Z]\d\d(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?{_WORD_END}",
        (
            _format_labeler(_is_iban),
            _positive_pattern_labeler("country", rf"\A{_any_of(IBAN_COUNTRIES)}", 0.9),
            _context_cue_labeler("account compte cuenta iban konto"),
            _NUMBER_CUE_LABELER,
        ),
        clue=r"\d\d\x20?(?:\d{0,3}[A-Z]|\d{4}\x20?[A-Z0-9])",
    ),
    EntityType(
        "birth_date",
        rf"(?=\d)(?<!\d)(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}|\d\d?\x20{_any_of(MONTHS)}\x20\d{{4}})(?!\d)",
        (
            _context_cue_labeler(
                "birth birthday born dob geboren nacida nacido nacimiento naissance né née",
                coverage=0.9,
            ),
            _context_cue_labeler(
                "copyright due posted published released updated", vote=-1
            ),
            _EMBEDDED_LABELER,
        ),
        clue=r"\d{4}-\d\d-\d\d|\d[./]\d\d?[./]\d{4}|\d\x20[A-Z][a-z]",
    ),
    EntityType(
        "address",
        rf"\d(?<![\p{{L}}\p{{N}}.,-]\d)\d{{0,4}}+(?:\x20{_CAPITALISED}){{2,4}}",
        (
            _positive_pattern_labeler(
                "street_type", rf"\x20{_any_of(STREET_TYPES)}\b", 0.8
            ),
            _negative_pattern_labeler("month", rf"\A\d++\x20{_any_of(MONTHS)}\b"),
            _context_cue_labeler("address deliver live lives resides ship"),
            _context_cue_labeler("copyright c", vote=-1, coverage=0.2, reach=0),
        ),
        clue=r"\d\x20\p{Lu}\p{Ll}",
    ),
    EntityType(
        "name",
        # The name lookahead rejects most capitalised words before the long exclusion list has to be checked.
        rf"(?=\p{{Lu}}\p{{Ll}}){_WORD_START}(?={_NAME})"
        rf"(?!(?iu:{_any_of(f'{TITLES} {NAME_CUES} {SENTENCE_OPENERS}')}){_WORD_END}){_NAME}",
        (
            Labeler(
                "title", 1, lambda: F.col("before").rlike(rf"{_TITLE_PREFIX}\z"), 0.3
            ),
            _positive_pattern_labeler(
                "given_name", rf"\A{_any_of(GIVEN_NAMES)}\x20", 0.5
            ),
            _positive_pattern_labeler(
                "family_name", rf"{_WORD_START}{_any_of(FAMILY_NAMES)}\z", 0.3
            ),
            _negative_pattern_labeler(
                "impersonal_word",
                rf"{_WORD_START}{_any_of(NON_PERSON_WORDS)}{_WORD_END}",
            ),
            _context_cue_labeler(NAME_CUES, coverage=0.3, reach=1),
        ),
    ),
)
