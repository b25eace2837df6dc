from vetrina.functions.stemmers import italian_stem, porter_stem, stem_token


def test_worked_examples():
    assert stem_token("portatile") == ("portatil", "portatil")
    assert stem_token("portatili") == ("portatil", "portatil")
    assert stem_token("gaming") == ("gaming", "game")
    assert stem_token("game") == ("gam", "gam")


def test_italian_published_samples():
    assert italian_stem("abbandonata") == "abbandon"
    assert italian_stem("guardandogli") == "guard"
    assert italian_stem("propagazione") == "propag"
    assert italian_stem("qualità") == "qualit"
    assert italian_stem("crocchi") == "crocc"


def test_porter_paper_examples():
    cases = {"caresses": "caress", "ponies": "poni", "relational": "relat", "conditional": "condit",
             "hopping": "hop", "filing": "file", "happy": "happi", "generalization": "gener",
             "agreed": "agre", "controll": "control", "electriciti": "electr", "sky": "sky"}
    for word, stem in cases.items():
        assert porter_stem(word) == stem, word


def test_long_and_odd_tokens():
    assert porter_stem("y" * 3000).startswith("yyy")
    assert stem_token("16gb") == ("16gb", "16gb")
    assert stem_token("") == ("", "")
