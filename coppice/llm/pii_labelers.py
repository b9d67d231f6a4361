"""PII candidate detectors and the labelers that vote on their spans: +1, -1, or 0 to abstain.

The patterns use possessive quantifiers and restrict where a match can start, so they run in linear time and
constant stack space on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    least,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from coppice.llm.matches import find_all, let

# Prior reliability of each labeler, before fitting on a corpus. The last two are weak: a vote from either is enough
# to accept a span only if that labeler has been observed to agree with the others.
LABELER_PRIORS = {
    "regex": 0.85,
    "gazetteer": 0.85,
    "cue": 0.85,
    "boundary": 0.85,
    "variety": 0.6,
    "assignment": 0.6,
}

# Gazetteers: mail providers, card issuer prefixes, dialling codes, access key prefixes, common given names.
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|orange|outlook|proton|yahoo|yandex"
CARD_PREFIXES = "34|35|37|4|5[1-5]|6011|62|65"
DIALLING_CODES = "1|31|32|33|34|39|41|43|44|49|52|54|55|61|81|86|91"
KEY_PREFIXES = "AIza|AKIA|ASIA|ghp_|gho_|glpat-|sk-|sk_live_|xox[abp]-"
GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Catherine|Daniel|David|Elizabeth|Emma|Hans|"
    "Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Louis|Lucía|Lukas|Manuel|"
    "Maria|María|Marie|Mary|Michael|Michel|Monika|Nathalie|Nicolas|Olivia|Patricia|Paul|Peter|Pierre|Richard|"
    "Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William"
)
# Non-identifying IP ranges: private, loopback and link-local.
LOCAL_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168"

# Context keywords that precede each kind of PII, or non-PII values, in English, German, French and Spanish.
MAIL_CUES = "e-?mail|mail|contact|write to|kontakt|courriel|correo"
IP_ADDRESS_CUES = "ip|ipv[46]|host|client|address|adresse|dirección"
CARD_CUES = "card|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta"
PHONE_CUES = (
    "phone|telephone|tel|call|mobile|fax|telefon|handy|téléphone|tél|teléfono|móvil"
)
IDENTITY_CUES = "ssn|social security|tax id"
SECRET_CUES = "password|passwd|secret|token|key|bearer|passwort|kennwort|mot de passe|contraseña|clave"
TITLES = "Mr|Mrs|Ms|Dr|Prof|Dear|Herr|Frau|Monsieur|Madame|Señor|Señora"
NON_PII_CUES = "version|release|build|commit|checksum|sha[0-9]+|md5|isbn|order|invoice|serial|tracking|section"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_HOST_LABEL = "[A-Za-z0-9-]++"


def _extract_digits(hit: Column) -> Column:
    return regexp_replace(hit, "[^0-9]", "")


def _is_ipv4_address(hit: Column) -> Column:
    return forall(split(hit, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(hit: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        return F.length(digits).between(13, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(hit), is_valid)


def _is_phone_number(hit: Column) -> Column:
    return F.length(_extract_digits(hit)).between(9, 15)


def _make_regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda hit: hit.rlike(pattern)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _vote_on_char_variety(hit: Column) -> Column:
    """Vote +1 for long runs of alternating letters and digits, -1 for a word plus a number or a repeated character."""
    is_alternating = (F.length(hit) >= 20) & (
        regexp_count(hit, lit("[0-9][A-Za-z]")) >= 3
    )
    return _vote(is_alternating, hit.rlike(r"^[A-Za-z_-]++[0-9]{1,4}$|(.)\1{5}"))


def _ends_with_cue(context: Column, cues: str) -> Column:
    """Check whether the context's last line ends with a cue, ignoring filler words such as "number is"."""
    return context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:[^\p{{L}}\n]+(?:is|at|me|on|no|number))*[^\p{{L}}\n]*\z"
    )


@dataclass(frozen=True)
class Detector:
    """A candidate ``pattern`` for one ``kind`` of PII, with the labeler settings used to vote on its matches.

    ``needs`` is a cheap prefilter pattern that the text must match. ``listed`` and ``unlisted`` are the positive
    and negative gazetteer patterns. Well-formed matches of a ``base`` detector are always accepted. Values of an
    ``opaque`` kind have no fixed format, so the character variety and assignment labelers also vote on them.
    """

    kind: str
    needs: str
    pattern: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    listed: str = "(?!)"
    unlisted: str = "(?!)"
    base: bool = False
    opaque: bool = False

    def votes(self, match: Column) -> Column:
        """Return the labeler votes for a match, in ``LABELER_PRIORS`` order."""
        hit, before = match["hit"], match["before"]
        has_adjacent_alnum = before.rlike(r"[\p{L}0-9]\z") | match["after"].rlike(
            r"[\p{L}0-9]"
        )
        return array(
            (
                when(self.well_formed(hit), 1).otherwise(-1)
                if self.well_formed
                else lit(0)
            ),
            _vote(hit.rlike(self.listed), hit.rlike(self.unlisted)),
            _vote(
                _ends_with_cue(before, self.cues), _ends_with_cue(before, NON_PII_CUES)
            ),
            _vote(lit(False), has_adjacent_alnum),
            _vote_on_char_variety(hit) if self.opaque else lit(0),
            (
                _vote(before.rlike(r"""[=:] ?["']?\z"""), before.rlike(r"[/\\#]\z"))
                if self.opaque
                else lit(0)
            ),
        )


DETECTORS = (
    Detector(
        "email",
        needs="@",
        pattern=rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@{_HOST_LABEL}(?:\.{_HOST_LABEL})++",
        cues=MAIL_CUES,
        well_formed=_make_regex_matcher("@"),
        listed=rf"(?i)@(?:{MAIL_PROVIDERS})\.",
        unlisted="(?i)^(?:no-?reply|info|admin|support)@",
        base=True,
    ),
    Detector(
        "ip",
        needs="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues=IP_ADDRESS_CUES,
        well_formed=_is_ipv4_address,
        unlisted=rf"^(?:{LOCAL_NETWORKS})\.",
        base=True,
    ),
    Detector(
        "card",
        needs="[0-9]",
        pattern="[0-9](?:[ -]?[0-9]){12,}+",
        cues=CARD_CUES,
        well_formed=_is_card_number,
        listed=f"^(?:{CARD_PREFIXES})",
        base=True,
    ),
    Detector(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=PHONE_CUES,
        well_formed=_is_phone_number,
        listed=rf"^\+(?:{DIALLING_CODES})[ (.-]",
        base=True,
    ),
    Detector(
        "phone",
        needs="[0-9]",
        pattern=r"[(0-9](?<![0-9+.-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}+(?![0-9])",
        cues=PHONE_CUES,
        well_formed=_make_regex_matcher(
            r"^(?:\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[.-][0-9]{4}|\(?0[1-9](?:[ ./)-]{0,2}[0-9]){8,9})$"
        ),
    ),
    Detector(
        "ssn",
        needs="[0-9]",
        pattern="[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues=IDENTITY_CUES,
        well_formed=_make_regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    Detector(
        "secret",
        needs="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        cues=SECRET_CUES,
        listed=f"^(?:{KEY_PREFIXES}).{{12}}",
        opaque=True,
    ),
    Detector(
        "ip",
        needs=":",
        pattern=r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        cues=IP_ADDRESS_CUES,
        well_formed=_make_regex_matcher(
            r"^\p{XDigit}{4}(?:(?::\p{XDigit}+){7}|(?::\p{XDigit}+)*:(?::\p{XDigit}+)+)$"
        ),
        unlisted="(?i)^(?:fe80|f[cd])",
    ),
    Detector(
        "email",
        needs=r"[\[(]at[\])]",
        pattern=rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?{_HOST_LABEL}"
        rf"(?:(?:\.| ?[\[(]dot[\])] ?){_HOST_LABEL})++",
        cues=MAIL_CUES,
        well_formed=_make_regex_matcher("[A-Za-z]{2}$"),
        listed=rf"(?i)[\])] ?(?:{MAIL_PROVIDERS})\b",
    ),
    Detector(
        "name",
        needs=" ",
        pattern=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{TITLES})"
        rf"(?: \p{{Lu}}\p{{Ll}}++(?<!{TITLES})){{1,2}}+",
        cues=f"{TITLES}|name|nom|nombre",
        listed=f"(?:^| )(?:{GIVEN_NAMES}) ",
    ),
)


def _find_detector_candidates(text: Column, detector_id: int) -> Column:
    def build_candidate(match: Column) -> Column:
        length = F.length(match["hit"])
        shape = (
            least(log2(length), lit(6)),
            3 * F.length(_extract_digits(match["hit"])) / length,
        )
        return struct(
            lit(detector_id).alias("detector"),
            (match["end"] - length).alias("start"),
            match["end"].alias("end"),
            DETECTORS[detector_id].votes(match).alias("votes"),
            array(*(feature.cast("int") for feature in shape)).alias("shape"),
        )

    return transform(find_all(text, DETECTORS[detector_id].pattern), build_candidate)


def find_candidates(text: Column) -> Column:
    """Return all matches in a text, each with its ``detector`` index, ``start``, ``end``, ``votes`` and ``shape``.

    ``shape`` holds the span classifier's additional features: binned length and binned digit ratio.
    """
    candidate_arrays = [
        when(
            text.rlike(prefilter),
            concat(
                *(
                    _find_detector_candidates(text, detector_id)
                    for detector_id in detector_ids
                )
            ),
        ).otherwise(array())
        for prefilter, detector_ids in groupby(
            range(len(DETECTORS)), lambda detector_id: DETECTORS[detector_id].needs
        )
    ]
    return concat(*candidate_arrays)
