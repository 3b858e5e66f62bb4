"""PII finder definitions: the regexes that generate candidate spans and their labeling rules.

Patterns use possessive quantifiers and match only from the start of a character run, so they run in
linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.spans import let


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given and family names, street suffixes, place and organisation keywords, public
# e-mail providers, and role-based mailboxes.
_GIVEN_NAMES = _any_of(
    """Ahmed Alice Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily
    Emma Fatima Francisco Hans James Jane Jean Jennifer Jessica John Jose José Joseph Juan Julia
    Karen Klaus Laura Linda Lucas Maria María Marie Mark Mary Michael Mohammed Olivia Patricia Paul
    Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas Ursula Wei William Yuki"""
)
_FAMILY_NAMES = _any_of(
    """Anderson Bernard Brown Chen Davis Dubois Fernández Fischer Garcia García González Johnson
    Jones Khan Kim López Martin Martínez Miller Moreau Müller Nguyen Patel Rodríguez Schmidt
    Schneider Singh Smith Taylor Wang Weber Williams Wilson"""
)
_STREET_WORDS = _any_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road Square Street Way"
)
_PLACE_WORDS = _any_of(
    """Bank City College Company Corporation County East Foundation General Inc Institute Island
    License Ltd National New North Public Saint San South States United University West"""
)
_MAIL_PROVIDERS = _any_of(
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
)
_ROLE_MAILBOXES = _any_of(
    "abuse admin contact info no-?reply postmaster sales support webmaster"
)
# Titles and salutations, and keywords that precede non-personal reference numbers.
_TITLES = _any_of(
    "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora"
)
_REFERENCE_NUMBER_WORDS = _any_of(
    "article build invoice isbn order part release serial sku ticket version"
)

_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Finder:
    """Generates candidate spans of one ``kind`` by applying ``pattern`` to texts matching ``hint``.

    The remaining fields configure the labelers. ``check`` validates a value's format; if the finder
    is ``certain``, valid values are always treated as PII. ``listed`` and ``impersonal`` are
    positive and negative gazetteer patterns. With ``needs_listing``, failing to match ``listed`` is
    a negative vote. ``cue`` and ``counter_cue`` match the text preceding a span.
    """

    kind: str
    hint: str
    pattern: str
    cue: str
    counter_cue: str = rf"(?i)\b{_REFERENCE_NUMBER_WORDS}\b\D{{0,10}}$"
    check: Callable[[Column], Column] | None = None
    listed: str | None = None
    impersonal: str | None = None
    certain: bool = False
    needs_listing: bool = False


def _preceding_cue_pattern(words: str) -> str:
    return rf"(?iu)\b{_any_of(words)}\b\D{{0,16}}$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_sum(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = (F.ascii(F.substring(digits, -position, 1)) - ord("0")) * (
                2 - position % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)

    return let(
        _digits(value),
        lambda digits: F.length(digits).between(12, 19) & (luhn_sum(digits) % 10 == 0),
    )


_MAIL_CUE = _preceding_cue_pattern(
    "contact correo courriel e-?mail mail mailto reach write"
)
_PHONE_CUE = _preceding_cue_pattern(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

FINDERS = (
    Finder(
        "email",
        hint="@",
        pattern=rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check=lambda value: F.lit(True),
        certain=True,
        listed=rf"(?i)@{_MAIL_PROVIDERS}\.",
        impersonal=f"(?i)^{_ROLE_MAILBOXES}@",
        cue=_MAIL_CUE,
    ),
    Finder(
        "ip",
        hint="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        check=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        certain=True,
        impersonal=r"^(?:0|10|127|169\.254|192\.168|255)\.",
        cue=_preceding_cue_pattern("address client host ip login"),
    ),
    Finder(
        "card",
        hint="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        check=_is_card_number,
        certain=True,
        listed="^(?:3[47]|4|5[1-5]|6011)[0-9 -]{12}",
        cue=_preceding_cue_pattern(
            "amex card carte credit debit karte mastercard tarjeta visa"
        ),
    ),
    Finder(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: F.length(_digits(value)).between(9, 15),
        certain=True,
        listed=r"^\+(?:1|7|33|34|39|44|49|52|55|61|81|86|91)\D",
        cue=_PHONE_CUE,
    ),
    Finder(
        "phone",
        hint="[0-9]",
        pattern=r"(?<![\w+.(-])(?:(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
        r"|0\d{2,4}[ /-]\d{5,8})(?![\w-]|\.\d)",
        check=lambda value: F.when(
            value.rlike(r"^\(?[2-9]\d\d[).-] ?[2-9]\d\d[.-]"), True
        ),
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
        cue=_PHONE_CUE,
    ),
    Finder(
        "national_id",
        hint="[0-9]",
        pattern=r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cue=_preceding_cue_pattern("insurance security ssn tax"),
    ),
    Finder(
        "address",
        hint="[0-9]",
        pattern=rf"(?<![\w.,-])\d{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        listed=rf" {_STREET_WORDS}\b",
        needs_listing=True,
        cue=_preceding_cue_pattern("address adresse deliver lives living resides ship"),
    ),
    Finder(
        "email",
        hint=r"[\[(]at[\])]",
        pattern=rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        check=lambda value: value.rlike(r"\b[a-z]{2,6}$"),
        listed=rf"(?i)at[\])] ?{_MAIL_PROVIDERS}\b",
        impersonal=rf"(?i)^{_ROLE_MAILBOXES}\b",
        cue=_MAIL_CUE,
    ),
    Finder(
        "name",
        hint=r" \p{Lu}",
        # Match two capitalised words, unless the first is a title or the second starts a name.
        pattern=rf"\p{{Lu}}(?<![\p{{L}}\d].)\p{{Ll}}++ (?=\p{{Lu}})(?<!{_TITLES} )"
        rf"(?!{_GIVEN_NAMES} \p{{Lu}}){_CAPITALISED}(?![\p{{L}}\d@])",
        listed=f"^{_GIVEN_NAMES} | {_FAMILY_NAMES}$",
        needs_listing=True,
        impersonal=rf"\b(?:{_PLACE_WORDS}|{_STREET_WORDS})\b",
        cue=rf"\b(?:{_TITLES}\.?|(?i:name is|name:|named|signed|sincerely,|regards,))\s$",
        counter_cue=r"(?i)\b(?:an?|the)\s$",
    ),
)
KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))
