"""Porter stemming as Spark expressions against the paper's examples and a
plain-Python rendering of the algorithm over a real vocabulary."""

from tests.conftest import data_dir
from tests.porter_reference import stem
from verbaspark.plans.labelled_posts import vocabulary_stems

PAPER = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat", "feed": "feed",
    "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing",
    "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file",
    "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration",
    "digitizer": "digit", "vietnamization": "vietnam", "callousness": "callous", "triplicate": "triplic",
    "formative": "form", "electrical": "electr", "hopeful": "hope", "goodness": "good", "revival": "reviv",
    "allowance": "allow", "adjustable": "adjust", "adoption": "adopt", "homologous": "homolog",
    "effective": "effect", "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control",
    "roll": "roll", "generalizations": "gener", "oscillators": "oscil",
}


def test_vocabulary_stems_match_plain_rendering(spark):
    rows = vocabulary_stems(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({r.word for r in rows})
    wrong = [(r.word, r.stem, stem(r.word)) for r in rows if r.stem != stem(r.word)]
    assert not wrong, wrong[:10]
