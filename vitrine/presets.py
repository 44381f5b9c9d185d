"""Rule data of the default (Brazilian retail) preset.

Every value here must stay exactly as written: the labels, cut-offs and rule
lists define what the published mart contains.
"""

from __future__ import annotations

import datetime as _dt

# Source systems that namespace record ids as ``SYSTEM-number``.
WIFI_PREFIX = "WIFI-"

# Customers updated on or before this instant are left out of the dimension
# (strict comparison).
CUSTOMER_UPDATED_AFTER = _dt.datetime(2016, 1, 1, 0, 0, 0)

# Purchases before this instant are left out of the fact (inclusive bound).
PURCHASES_SINCE = _dt.datetime(2017, 1, 1, 0, 0, 0)

# Gender domain of the customer dimension.
MALE = "MASCULINO"
FEMALE = "FEMININO"
GENDER_UNKNOWN = "NÃO INFORMADO"

# First-name lexicon answers that count as a definite gender.
LEXICON_GENDERS = {"male": MALE, "female": FEMALE}

# Names that force the gender when any word of the full name equals one of
# them, ignoring case (accents matter).  The female list wins over the male one.
MALE_OVERRIDE_NAMES = [
    "Luiz", "Thiago", "Davi", "Robson", "Wellington", "Willian", "Fábio", "Vinícius", "Everton",
    "Jeferson", "Junior", "Antônio", "Murilo", "Breno", "Ryan", "Kaique", "Kauan", "Jhonatan",
    "Adilson", "Kaio", "Gilson", "Caique", "Kauã", "Alexsandro", "Jonatas", "Washington", "Higor",
    "Maicon", "Sidney", "Eder", "Fabrício", "Weslley", "Yago", "Maycon", "Sidnei", "Edilson",
    "Ailton", "Cauã", "Valdir", "Wanderson",
]
FEMALE_OVERRIDE_NAMES = [
    "Thais", "Andressa", "Kelly", "Gisele", "Daiane", "Talita", "Vitoria", "Janaina", "Giovana",
    "Tamires", "Elisangela", "Dayane", "Thaís", "Nayara", "Lais", "Sueli", "Regiane", "Andreza",
    "Carol", "Gabrielly", "Yasmim", "Isadora", "Roseli", "Thamires", "Suelen", "Geovana",
    "Aparecida", "Luciene", "Rayssa", "Thayna", "Rayane", "Tais", "Geovanna", "Lidiane", "Laís",
    "Heloisa", "Isabelly", "Deise", "Mônica", "Maiara", "Rafaela", "Glaucia", "Stefany", "Keila",
    "Cleide", "Franciele", "Nathália", "Tainá", "Iara", "Nicolly", "Cibele", "Laryssa", "Janaína",
    "Thays", "Rosemeire", "Andréia", "Nicoly",
]

# Email typo repairs: first a trailing ".com.com" becomes ".com", then each
# (pattern, replacement) pair is applied once, in this order, as a
# case-sensitive unanchored regular expression ('.' matches any character).
EMAIL_TRAILING_FIX = (r"\.com\.com$", ".com")
EMAIL_DOMAIN_RULES = [
    ("@gmai.com", "@gmail.com"), ("@gamil.com", "@gmail.com"), ("@gmal.com", "@gmail.com"),
    ("@gmil.com", "@gmail.com"), ("@gsmsil.com", "@gmail.com"), ("@gmail.coml", "@gmail.com"),
    ("@gmail.vom", "@gmail.com"), ("@gmqil.com", "@gmail.com"), ("@gemail.com", "@gmail.com"),
    ("@gmail.coma", "@gmail.com"), ("@hormail.com", "@hotmail.com"), ("@homail.com", "@hotmail.com"),
    ("@hotmail.con", "@hotmail.com"), ("@hotmai.com", "@hotmail.com"), ("@hotnail.com", "@hotmail.com"),
    ("@hotmial.com", "@hotmail.com"), ("@hotmil.com", "@hotmail.com"), ("@hotamil.com", "@hotmail.com"),
    ("@htmail.com", "@hotmail.com"), ("@jotmail.com", "@hotmail.com"), ("@hotmail.vom", "@hotmail.com"),
    ("@yahool.com", "@yahoo.com"), ("@yahoo.com.be", "@yahoo.com"), ("@yhaoo.com.br", "@yahoo.com"),
    ("@yahoo.com.bar", "@yahoo.com"),
]

# Age bands: (lower bound inclusive, label); ages below the first bound get
# the first label, unknown ages the unknown label.
AGE_UNKNOWN = "desconhecido"
AGE_BANDS = [
    (None, "< 18"), (18, "18 a 29"), (30, "30 a 39"), (40, "40 a 49"),
    (50, "50 a 59"), (60, "60 a 69"), (70, "70+"),
]
# Birth dates outside this range are treated as unknown.
BIRTH_DATE_MIN = _dt.date(1677, 9, 22)
BIRTH_DATE_MAX = _dt.date(2262, 4, 11)
DAYS_PER_YEAR = 365

# Purchase value bands: (upper bound, upper bound inclusive, label, order).
# The last band has no upper bound.  Null amounts are unknown, order 0.
VALUE_UNKNOWN = ("desconhecido", 0)
VALUE_BANDS = [
    (100, False, "< R$100", 1),
    (300, True, "R$101 a R$300", 2),
    (500, True, "R$301 a R$500", 3),
    (750, True, "R$501 a R$750", 4),
    (1000, True, "R$751 a R$1000", 5),
    (None, None, "R$1000+", 6),
]

# Brazilian telephone numbering plan: country code, valid two-digit area
# codes (DDD), mobile subscriber numbers (9 + 8 digits) and fixed lines
# ([2-5] + 7 digits).
BR_COUNTRY_CODE = "55"
BR_AREA_CODES = [
    "11", "12", "13", "14", "15", "16", "17", "18", "19", "21", "22", "24", "27", "28",
    "31", "32", "33", "34", "35", "37", "38", "41", "42", "43", "44", "45", "46", "47",
    "48", "49", "51", "53", "54", "55", "61", "62", "63", "64", "65", "66", "67", "68",
    "69", "71", "73", "74", "75", "77", "79", "81", "82", "83", "84", "85", "86", "87",
    "88", "89", "91", "92", "93", "94", "95", "96", "97", "98", "99",
]
BR_MOBILE_PATTERN = r"9[0-9]{8}"
BR_FIXED_PATTERN = r"[2-5][0-9]{7}"

# National numbers of other countries by country code: lengths and leading digits
# of geographic and mobile numbers in the public numbering plans.
PHONE_PLANS = {
    "1": r"[2-9][0-9]{2}[2-9][0-9]{6}",
    "27": r"[1-8][0-9]{8}",
    "31": r"([1-57][0-9]{8}|6[1-58][0-9]{7})",
    "32": r"([1-9][0-9]{7}|4[5-9][0-9]{7})",
    "33": r"[1-79][0-9]{8}",
    "34": r"[6-9][0-9]{8}",
    "351": r"(2[1-9][0-9]{7}|9[1-36][0-9]{7})",
    "353": r"([1-79][0-9]{6,8}|8[35-9][0-9]{7})",
    "39": r"(0[0-9]{5,10}|3[0-9]{8,9})",
    "41": r"([2-6][0-9]{8}|7[4-9][0-9]{7})",
    "44": r"(1[0-9]{8,9}|2[0-9]{9}|7[1-57-9][0-9]{8})",
    "49": r"([2-9][0-9]{5,10}|1[5-7][0-9]{8,9})",
    "51": r"(1[0-9]{7}|[4-8][0-9]{7}|9[0-9]{8})",
    "52": r"[2-9][0-9]{9}",
    "54": r"([1-3][0-9]{9}|9[1-3][0-9]{9})",
    "56": r"[2-9][0-9]{8}",
    "57": r"(3[0-9]{9}|60[1-8][0-9]{7})",
    "591": r"([2-4][0-9]{7}|[67][0-9]{7})",
    "595": r"([2-8][0-9]{6,8}|9[6-9][0-9]{7})",
    "598": r"([24][0-9]{7}|9[1-9][0-9]{6})",
    "61": r"([2378][0-9]{8}|4[0-9]{8})",
    "81": r"([1-9][0-9]{8}|[789]0[0-9]{8})",
    "86": r"(1[3-9][0-9]{9}|[2-9][0-9]{8,10}|10[0-9]{8})",
    "91": r"[2-9][0-9]{9}",
    "244": r"[29][0-9]{8}",
    "258": r"(2[0-9]{7}|8[2-7][0-9]{7})",
}

# Countries with plans of one form: national numbers (fixed lines and mobiles) -> country codes.
SHARED_PHONE_PLANS = {
    r"[1-9][0-9]{4}": "500 682",
    r"[1-9][0-9]{5}": "298 299 681 687",
    r"[1-9][0-9]{4,6}": "247 290 672 676 677 678 683 685 688 690",
    r"[1-9][0-9]{6}": "220 238 239 246 248 269 291 297 501 592 673 674 679 680 691 692 960",
    r"[1-9][0-9]{5,6}": "597",
    r"[1-9][0-9]{6,7}": "230 267 372 507 599 670 675 686 961 965 975",
    r"[2-9][0-9]{7}": "45 65 216 222 223 226 227 228 232 235 236 253 257 266 268 350 356 357 371 502 503 504 505 506 509 852 853 "
                      "968 973 974",
    r"[1-9][0-9]{7}": "53 370 373 374 386 389 689 976 993",
    r"[1-9][0-9]{6,8}": "231 241 243 245 252 254 265 354 359 376 377 381 382 383 385 387 423 967",
    r"[1-9][0-9]{7,8}": "218 224 264 355 855 886 963 970",
    r"[1-9][0-9]{8}": "48 93 94 211 221 233 237 240 249 250 251 255 256 260 261 262 375 380 420 421 590 594 596 508 992 994 995 996 998",
    r"0?[1-9][0-9]{7,8}": "242",
    r"[1-9][0-9]{9}": "98",
    r"[1-9][0-9]{4,10}": "263 352 358 378 850 856",
}
# Further countries whose fixed lines and mobiles differ in length or leading digits.
PHONE_PLANS |= {
    "7": r"[346-9][0-9]{9}",
    "20": r"(1[0125][0-9]{8}|2[0-9]{8}|[3-9][0-9]{7,8})",
    "30": r"(2[0-9]{9}|69[0-9]{8})",
    "36": r"([2357]0[0-9]{7}|31[0-9]{7}|[1-9][0-9]{7})",
    "40": r"[237][0-9]{8}",
    "43": r"(6[5-9][0-9]{7,11}|[1-57][0-9]{3,11}|6[1-4][0-9]{3,10})",
    "46": r"(7[02369][0-9]{7}|[1-689][0-9]{6,8})",
    "47": r"[2-79][0-9]{7}",
    "58": r"[24][0-9]{9}",
    "60": r"(1[0-9]{8,9}|[3-9][0-9]{7,8})",
    "62": r"(8[0-9]{8,11}|[2-79][0-9]{6,9})",
    "63": r"(9[0-9]{9}|[2-8][0-9]{8})",
    "64": r"(2[0-9]{7,9}|[34679][0-9]{7})",
    "66": r"([689][0-9]{8}|[2-7][0-9]{7})",
    "82": r"(1[0-9]{8,9}|2[0-9]{7,8}|[3-6][0-9]{7,9}|70[0-9]{8})",
    "84": r"([35789][0-9]{8}|2[0-9]{9})",
    "90": r"[2-5][0-9]{9}",
    "92": r"(3[0-9]{9}|[24-9][0-9]{7,9})",
    "95": r"(9[0-9]{7,9}|[1-8][0-9]{5,8})",
    "212": r"[5-8][0-9]{8}",
    "213": r"([5-7][0-9]{8}|[2-4][0-9]{7})",
    "225": r"[02][0-9]{9}",
    "229": r"(01[0-9]{8}|[2-9][0-9]{7})",
    "234": r"([7-9][01][0-9]{8}|[1-9][0-9]{6,7})",
    "593": r"(9[0-9]{8}|[2-7][0-9]{7})",
    "880": r"(1[3-9][0-9]{8}|[2-9][0-9]{6,9})",
    "962": r"(7[789][0-9]{7}|[2-6][0-9]{7})",
    "964": r"(7[0-9]{9}|[1-6][0-9]{7,8})",
    "966": r"(5[0-9]{8}|1[1-7][0-9]{7})",
    "971": r"(5[0-9]{8}|[2-4679][0-9]{7})",
    "972": r"([57][0-9]{8}|[23489][0-9]{7})",
    "977": r"(9[78][0-9]{8}|[1-9][0-9]{7})",
}
PHONE_PLANS |= {code: national for national, codes in SHARED_PHONE_PLANS.items() for code in codes.split()}

# Brand-name similarity threshold of the merge step (ratio 2M/T).
BRAND_MATCH_CUTOFF = 0.88

# Weekday names used by the Wi-Fi metrics, Sunday first.
WEEKDAYS_PT = ["domingo", "segunda-feira", "terça-feira", "quarta-feira", "quinta-feira",
               "sexta-feira", "sábado"]

# Sample size of a test-mode refresh.
TEST_SAMPLE_ROWS = 2000
