"""Patterns and keyword lists for PII detection. All patterns are Java regular expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Patterns for the certain (always reported) kinds. Possessive quantifiers avoid regex stack overflows on long runs.
# Emails are matched only at the start of a run or the end of the previous match, which keeps the search linear.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


@dataclass(frozen=True)
class PiiKind:
    """Labeling rules for a kind of PII that a regex alone cannot reliably identify. ``pattern`` matches candidates.

    The regex labeler votes for candidates matching ``usual_form`` and against those matching ``harmless_form``. The
    gazetteer labeler votes for candidates with one of ``entries`` at the position given by the ``entry_place`` regex
    template, and against those containing one of ``stop_words``. The context labeler votes for candidates shortly after
    one of ``cues``, and against those directly after one of ``counter_cues``.
    """

    name: str
    pattern: str
    usual_form: str
    harmless_form: str
    entries: Sequence[str]
    cues: Sequence[str]
    counter_cues: Sequence[str]
    stop_words: Sequence[str] = ()
    entry_place: str = "^{}"
    needs_digit: bool = True


# Keywords indicating that the following number is not a personal identifier.
_NON_PII_NUMBER_KEYWORDS = "article build doi ean invoice isbn issn item order part serial sku timestamp tracking version".split()
_HONORIFIC_PATTERN = r"(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Mx|Prof|Sr|Sra)\.? "
# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elizabeth Emily
    Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus
    Laura Linda Luis Manuel Maria María Marie Mary Matthew Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul
    Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()

KINDS = (
    PiiKind(
        name="account",
        pattern=r"(?<![A-Za-z0-9])[0-9](?:[ -]?[0-9]){8,18}(?![A-Za-z0-9])",
        usual_form=r"[0-9]{15,19}|^[0-9]{4}(?:[ -][0-9]{4}){3}|^[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|^\d{3}-\d\d-\d{4}$",
        harmless_form=r"^(?:19|20)\d\d-\d\d-\d\d|0{8}$|^(?:[0-9]{1,3} ){4}",
        # Issuer (IIN) prefixes of the major card networks.
        entries="34 35 37 4 51 52 53 54 55 6011 62 65".split(),
        cues="account amex card carte compte cuenta karte konto mastercard passport security ssn tarjeta visa".split(),
        counter_cues=_NON_PII_NUMBER_KEYWORDS,
        entry_place="^(?=.{{15}}){}",
    ),
    PiiKind(
        name="iban",
        pattern=r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        usual_form=r"^[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]){8}",
        harmless_form=r"[A-Z]{8}",
        # Country codes.
        entries="AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split(),
        cues="account bank compte cuenta iban konto transfer".split(),
        counter_cues=_NON_PII_NUMBER_KEYWORDS,
    ),
    PiiKind(
        name="local_phone",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![\w-])",
        usual_form=r"^\([0-9]{2,5}\)|^[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$",
        harmless_form=r"^(?:19|20)\d\d[ ./-]|^\d\d[./-]\d\d[./-]\d{2,4}$|^\d{2,3}(?:[ .]\d{3})+$|^(?:\d+\.){3}\d+$",
        # UK and German mobile prefixes, plus the London and Berlin area codes.
        entries="015 016 017 020 030 074 075 077 078 079".split(),
        cues="call cell fax handy mobile phone tel telefon telephone teléfono téléphone".split(),
        counter_cues=_NON_PII_NUMBER_KEYWORDS,
    ),
    PiiKind(
        name="secret",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        usual_form=r"^(?:[0-9a-f]{32,64}|[0-9A-Z]{20,64}|(?:[a-z]{2,8}[_-]){1,2}[0-9A-Za-z]{24,})$",
        harmless_form=r"^(?:[A-Za-z]{2,12}[_-]){3}|^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-",
        # Known API key and access token prefixes.
        entries="AIza AKIA ASIA ghp_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split(),
        cues="apikey authorization bearer credential key passwd password secret token".split(),
        counter_cues="checksum commit digest etag hash md5 revision sha sha1 sha256".split(),
    ),
    PiiKind(
        name="address",
        pattern=r"(?<![\w.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,20}+){2,4}(?:, \p{Lu}\p{Ll}{1,20}+,? [A-Z]{2} [0-9]{5})?",
        usual_form=r"[A-Z]{2} [0-9]{5}$",
        harmless_form=r"\b(\p{L}+) \1\b",
        entries="Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way".split(),
        cues="address adresse deliver dirección lives resides ship".split(),
        counter_cues="chapter figure page section table top version".split(),
        entry_place=r" {}\b",
    ),
    PiiKind(
        name="name",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_HONORIFIC_PATTERN}|\p{{Lu}}\p{{Ll}}{{1,20}}+ )"
        r"\p{Lu}\p{Ll}{1,20}+(?:[ -]\p{Lu}\p{Ll}{1,20}+)?(?!\p{L})",
        usual_form=rf"\b{_HONORIFIC_PATTERN}",
        harmless_form=r"(?<!\p{L})(\p{L}+) \1(?!\p{L})",
        entries=_GIVEN_NAMES,
        cues="author contact dear name named patient regards signed sincerely".split(),
        counter_cues="fort lake mount saint the".split(),
        stop_words="Airport Company Foundation Hospital Inc License Museum Park School Street University".split(),
        entry_place=r"(?<!\p{{L}}){} ",
        needs_digit=False,
    ),
)
