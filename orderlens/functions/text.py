"""Text constants for building matching keys."""

# Accented upper-case Portuguese letters and their unaccented forms, used only to
# build matching keys; output values keep their accents.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"
