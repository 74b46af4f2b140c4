"""Keyword lists for PII detection in English, German, French and Spanish.

Each constant is a regex alternation. Cues (context keywords) are lowercase and match as word
prefixes unless they are followed by ``WORD_END``.
"""

from __future__ import annotations


def _any_of(words: str) -> str:
    return "|".join(words.split())


WORD_END = r"(?!\p{L})"
GIVEN_NAMES = _any_of(
    """Adam Ahmed Aisha Alain Alex Ali Alice Amy Ana Andreas Andrew Anna Anthony Antoine Antonio
    Barbara Birgit Brian Camille Carlos Carmen Catherine Charles Charlotte Chloé Christopher Claire
    Claudia Daniel David Diego Edward Elena Elizabeth Emily Emma Eric Erika Fatima Felix Francisco
    François George Giulia Grace Hannah Hans Harry Helen Henry Isabel Isabelle Ivan Jack Jacques
    James Jane Jason Javier Jean Jennifer Jessica John Jonas José Joseph Juan Julia Julien Jürgen
    Karen Kate Katrin Kevin Klaus Laura Lena Linda Lisa Louis Lucía Luis Lukas Manuel Marco Margaret
    Maria María Marie Mark Markus Marta Martin Mary Matthew Matthias Max Michael Michel Miguel
    Mohammed Monika Nancy Nathalie Nicolas Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro
    Peter Petra Philippe Pierre Priya Rachel Raj Rebecca Richard Robert Ryan Sabine Samuel Sarah
    Simon Sofía Sophie Stefan Steven Susan Sylvie Thomas Tom Ursula Uwe Wei William Wolfgang Yuki"""
)
TITLES = _any_of(
    "Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Monsieur Madame Mme Sr Sra Señor Señora"
)
GREETINGS = _any_of(
    "Dear Hi Hello Liebe Lieber Hallo Bonjour Cher Chère Hola Estimado Estimada"
)
# Capitalised words indicating that a name does not refer to a person.
THINGS = _any_of(
    """Street Road Avenue Lane Square Park Station Airport Bridge River Hall Hotel Museum School
    University College Hospital Church Company Group Bank Inc Ltd Team Customer Service Support
    Manager Sir World Prize Day"""
)
# Three-letter month prefixes.
MONTHS = _any_of(
    """jan ene feb fév mar mär apr avr abr may mai jun jui jul aug aoû ago sep oct okt nov dec dez
    déc dic"""
)
STREETS = _any_of(
    "Street St Road Rd Avenue Ave Lane Ln Boulevard Blvd Terrace Crescent Gardens"
)
# Street suffixes that also occur in other names.
AMBIGUOUS_STREETS = _any_of("Drive Court Place Way Close Square Hill Row")
GERMAN_STREETS = _any_of(r"straße strasse str\. weg gasse allee damm")
FRENCH_STREETS = _any_of("rue avenue boulevard allée impasse chemin quai place")
SPANISH_STREETS = _any_of(r"calle avenida avda\. plaza paseo c/")

_POSSESSIVES = "my|his|her|our|your|their|meine|mon|mi"
EMAIL_CUES = "e?-?mail|contact|write|reach|kontakt|courriel|correo"
PHONE_CUES = (
    "tel|tél|phone|call|ring|dial|reach|text|sms|contact|mobil|móvil|cell|fax|whatsapp|landline"
    "|voicemail|handy|ruf|anruf|erreich|durchwahl|portable|appel|joign|joindre|llam|llám"
    rf"|(?:{_POSSESSIVES}) (?:(?:new|home|work|direct) )?(?:number|line|nummer|numéro|número)"
)
HOST_CUES = "ip|host|client|addr|from"
IDENTITY_CUES = (
    "ssn|social (?:security|insurance)|tax ?(?:id|payer|number)|passport|national (?:id|insurance)"
    "|identity|id card|driv(?:ing|er'?s) licen|steuer|ausweis|personalausweis|reisepass|sécu"
    f"|passeport|pasaporte|(?:dni|nif|ni number){WORD_END}"
)
ACCOUNT_CUES = "iban|account|transfer|konto|compte|cuenta"
BIRTH_CUES = (
    r"born|birth|d\.?o\.?b|geb(?:oren|urt|\.)|naissance|anniversaire|naci[dmó]|nací|cumplea"
    f"|née?{WORD_END}"
)
SECRET_CUES = (
    "pass(?:word|wort|wd|code|phrase)?|pwd|secret|token|(?:api)?key|passe|contraseña"
)
KEY_CUES = "key|token|secret|bearer|auth"
NAME_CUES = (
    f"(?:{TITLES.lower()}|{GREETINGS.lower()}|named?|i am|i'm|signed|regards|sincerely|attn|patient"
    "|tenant|applicant|employee|colleague|friend|neighbou?r|wife|husband|daughter|brother|sister"
    f"|mother|father|heiße|heißt|grüßen?|m'appelle|nom|cordialement|llamo|nombre|saludos){WORD_END}"
)
ADDRESS_CUES = (
    "liv(?:e|ing)|address|home|resid|moved?|ship|deliver|send|wohn|adresse|anschrift|habite|domicil"
    "|viv[eo]|direcci"
)
# Keywords indicating that the following number, code or date is not PII.
NON_PII_CUES = (
    "order|invoice|isbn|sku|serial|version|commit|md5|checksum|hash|uuid|ticket|tracking|total"
    "|price|batch|receipt|released|published|updated|founded|bestell|rechnung|commande|factur"
    f"|pedido|(?:part|sha|build|model|item){WORD_END}"
)
