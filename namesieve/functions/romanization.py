"""Transliteration tables for Cyrillic and Greek, and phonetic normalization rules."""

# Per-letter mappings that follow passport and English-language usage (BGN/PCGN and ELOT 743).
LETTER_TRANSLITERATIONS = dict(pair.split(":") for pair in """
    а:a б:b в:v г:g д:d е:e ё:yo ж:zh з:z и:i й:y к:k л:l м:m н:n о:o п:p р:r с:s т:t у:u ф:f х:kh
    ц:ts ч:ch ш:sh щ:shch ъ: ы:y ь: э:e ю:yu я:ya є:ye і:i ї:yi ґ:g ў:w ђ:dj ј:j љ:lj њ:nj ћ:c џ:dz
    α:a β:v γ:g δ:d ε:e ζ:z η:i θ:th ι:i κ:k λ:l μ:m ν:n ξ:x ο:o π:p ρ:r σ:s ς:s τ:t υ:y φ:f χ:ch
    ψ:ps ω:o ά:a έ:e ή:i ί:i ό:o ύ:y ώ:o ϊ:i ϋ:y ΐ:i ΰ:y
    """.split())

# (pattern, replacement) rules for letters transliterated as a group. Input must be lowercase.
LETTER_GROUP_RULES = (
    ("дж", "j"),
    ("ο[υύ]", "ou"),
    ("(?<=[αεη])[υύ](?=[θκξπσςτφχψ])", "f"),
    ("(?<=[αεη])[υύ]", "v"),
    ("μπ", "b"),
    (r"\bντ", "d"),
    (r"\bγκ", "g"),
    ("γ[γκ]", "ng"),
    ("γ[ιί](?=[αάοόωώo])", "y"),
    ("τζ", "j"),
)

# Map Latin spellings that vary between romanization systems to a canonical form.
PHONETIC_RULES = (
    ("shch|sch", "sh"),
    ("dzh|dj|tz", "j"),
    ("[kc]h", "h"),
    ("ph", "f"),
    ("x", "ks"),
    ("ck|[cq]", "k"),
    ("w", "v"),
    ("ou", "u"),
    ("n[td](?=[a-z])", "d"),
    ("m[pb]", "b"),
    ("[yj]", "i"),
    (r"([a-z])\1+", "$1"),
)
