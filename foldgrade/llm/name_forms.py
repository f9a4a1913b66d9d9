"""Word lists, suffixes and contexts for generating training examples of names and other capitalised words."""

# Common given names in several languages.
GIVEN_NAMES = """
    Adam Ahmed Alexander Alice Ali Amanda Ana Andrea Andrew Anna Antonio Barbara Benjamin Carlos Carmen
    Catherine Charles Christian Christine Claire Daniel David Diego Elena Elizabeth Emily Emma Eric Fatima
    Francesca François George Giovanni Hannah Hans Helen Henry Hiroshi Isabel Ivan Jacques James Jean Jennifer
    Jessica Johanna John José Joseph Juan Julia Karen Kevin Klaus Laura Linda Lisa Louis Lucas Manuel Margaret
    Maria Mark Martin Mary Matthew Michael Mohammed Monika Natalia Nicolas Olga Oliver Pablo Patricia Paul
    Pedro Peter Pierre Rachel Raj Richard Robert Samuel Sarah Sofia Stefan Stephen Susan Thomas Victor William
""".split()

# Suffixes of surnames and of non-person names (things and places).
SURNAME_SUFFIXES = "son sen er ler man mann berg stein ley ton ez es ov ova ski ini elli eau ier s".split()
NON_PERSON_SUFFIXES = (
    "tion ment ity ance ing ings al ic ive ure ware ery ville burg land ia".split()
)

# Capitalised words that are not person names.
NON_PERSON_WORDS = """
    January February July September October December Monday Wednesday Thursday Saturday Sunday New North South
    East West Great United General Public Open First The This Our Street Road River Park City Bank Company Group
    University School Hospital Department Office Service System Data Project Report Policy Program Center
""".split()

# Greetings, and the groups and roles that follow them as often as a person's name does.
GREETINGS = ("Dear", "Hi", "Hello", "Contact:")
GENERIC_ADDRESSEES = "All Colleagues Customer Everybody Everyone Friends Member Reader Sales Support Team User".split()

# (left, right) context words around a person name, a non-person name, or either.
PERSON_CONTEXTS = (
    ("", "said"),
    ("", "wrote"),
    ("", "told us"),
    ("", "who"),
    ("", "and her"),
    ("", "and his"),
    ("according to", ""),
    ("ask", ""),
    ("thanks to", ""),
    ("spoke with", ""),
    ("our colleague", ""),
)
NON_PERSON_CONTEXTS = (
    ("the", ""),
    ("a", ""),
    ("in", ""),
    ("near", ""),
    ("of the", ""),
    ("at", ""),
    ("on", ""),
)
NEUTRAL_CONTEXTS = (
    ("", ""),
    ("", "has"),
    ("", "will"),
    ("by", ""),
    ("to", ""),
    ("for", ""),
    ("and", ""),
)
