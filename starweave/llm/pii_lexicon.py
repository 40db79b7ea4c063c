"""English, German, French and Spanish word lists for the gazetteer and context labelers."""

# Common given names.
GIVEN_NAMES = frozenset(
    """aisha alice ana andrea andreas anna antonio barbara camille carlos carmen charles chloé
    claire daniel david elena elizabeth emily emma fatima francisco françois hannah hans isabel
    james javier jean jennifer jessica john jorge josé joseph juan julia jürgen karen klaus laura
    linda lucía luis lukas manuel maria maría marie mary michael miguel mohammed monika nathalie
    nicolas olivia patricia paul peter pierre priya richard robert sabine sarah sophie stefan susan
    thomas ursula wei william wolfgang""".split()
)

# Common family names.
FAMILY_NAMES = frozenset(
    """anderson becker bernard brown chen davis dubois durand fernández fischer garcia garcía gómez
    gonzález hernández hoffmann jackson johnson jones khan kim laurent lee lefebvre leroy lopez
    lópez martin martínez meyer miller moore moreau müller nguyen patel pérez petit rodriguez
    rodríguez sánchez schmidt schneider schulz singh smith taylor wagner wang weber williams
    wilson""".split()
)

# Honorifics that precede a name.
TITLES = ("Dr", "Frau", "Herr", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")

# Place and organisation terms, plus stop words that do not occur in personal names.
IMPERSONAL_WORDS = frozenset(
    """airport and avenue bank bridge church city college company corporation county das der die el
    foundation gmbh hospital hotel inc institute island la lake le les license los ltd museum new
    north of park public rights river road saint san santa school south square station street the
    united university""".split()
)

# Widely used top-level domains.
TOP_LEVEL_DOMAINS = frozenset(
    """ar at au be biz br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org pl ru
    se uk us""".split()
)

# Extensions of file names that can be mistaken for email addresses, e.g. `logo@2x.png`.
FILE_EXTENSIONS = frozenset(
    "css gif html jpeg jpg js json pdf png svg ts txt webp".split()
)

# Local parts of role-based email addresses, which do not identify an individual.
ROLE_MAILBOXES = frozenset(
    "git mailer-daemon no-reply noreply postmaster root webmaster".split()
)

# Card number prefixes for Mastercard, Diners, American Express, JCB, Visa,
# Discover and UnionPay.
CARD_PREFIXES = tuple(
    "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 64 65".split()
)

# Country calling codes.
CALLING_CODES = tuple(
    """1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 58 60 61 62 63 64
    65 66 81 82 84 86 90 91 92 98 212 234 254 351 353 358 380 420 966 971 972""".split()
)

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
    "PL": 28,
    "PT": 25,
}

# Public DNS resolver addresses, which do not identify an individual.
PUBLIC_RESOLVERS = frozenset(["1.0.0.1", "1.1.1.1", "8.8.4.4", "8.8.8.8", "9.9.9.9"])

# Cue words suggesting that the following value is PII, by kind.
CUES = {
    "email": "contact correo courriel email kontakt mail mailto reach write",
    "ip": "address adresse client connected from host ip logged login visitor",
    "card": "amex card carte charged credit debit karte kreditkarte mastercard paid tarjeta visa",
    "phone": "call cell dial fax handy mobile móvil phone tel tél telefon teléfono téléphone",
    "ssn": "security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "name": "am author by called cher contact dear liebe lieber name signed "
    + " ".join(TITLES),
}

# Cue words suggesting that the following number is not PII.
IMPERSONAL_CUES = frozenset(
    """article build chapter doi ean invoice isbn item model order part price product release
    section serial sku timestamp total tracking v version""".split()
)
