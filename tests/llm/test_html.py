import random

from tidemark.llm.html import extract_text, visible_text


def test_layout():
    page = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body hidden-x>
      <h1>Fish &amp; chips</h1><p>One <b>two</b>
      three<br>four<p>five<div style="display: none">no<p>no</div><span hidden>no</span>
      <ul><li>a<li>b<ol><li>c</ol></ul><!-- no --><script>var a = "<p>no</p>";</script>
      <table><tr><th>Name<th>Price<tr><td>Tea<td>2<tr><td>Coffee<td>10</table>last</body></html>"""
    assert visible_text(page) == "\n".join([
        "Fish & chips", "", "One two three", "four", "", "five", "", "- a", "- b", "  1. c", "",
        "Name    Price", "Tea     2", "Coffee  10", "", "last"])


def test_odd_pages(spark):
    assert visible_text("</p></div>a < b<td>c") == "a < b\nc"
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    assert visible_text("<p title='>'>x</p><pre>a\n  b</pre>") == "x\n\na\n  b"
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "<p>a", "x"), (2, "<p>b", "x")], "page_id long, html string, text string")
    assert sorted((str(r.page_id), str(r.text)) for r in extract_text(pages).collect()) == [("1", "None"), ("2", ""), ("2", "b"), ("None", "a")]


def test_text_in_tables_drawings_and_preformatted_blocks():
    assert visible_text("<table><tr><form><td>x</td></form></tr></table>") == "x"
    assert visible_text("<table><tr>loose<td>a<td>b</tr></table>") == "loose\na  b"
    assert visible_text("<table><td>a<td>b<tr><td>c</table>") == "a  b\nc"
    assert visible_text("<form><table><tr><td>a</form><td>b</table>c</form>") == "a  b\n\nc"
    assert visible_text("<pre>def <b>f</b>(x):\n\n    return  x\n</pre>") == "def f(x):\n \n    return  x"
    assert visible_text("<pre><a><b><i><u><s>1\n  2</s></u></i></b></a></pre>") == "1\n  2"
    assert visible_text("<p>a<svg><title>t</title><path d='M0'/><text>b</text><text>c</text></svg>") == "a\nb\nc"
    assert visible_text("<math><mi>x</mi><mo>+</mo><mn>1</mn></math>") == "x+1"
    assert visible_text("<ol start=5><li>a<li>b<li value='9'>c</ol>") == "5. a\n6. b\n9. c"
    assert visible_text("<b><p>x</b>y</p>") == "xy"


def test_every_visible_word_of_random_pages_is_kept_in_order():
    """Pages are made up together with the words that a reader sees."""
    draw = random.Random(4)
    blocks = ["div", "p", "section", "blockquote", "pre", "span", "b", "form", "svg", "h2"]

    def make(depth: int, inline: bool, seen: bool) -> str:
        html = ""
        for _ in range(draw.randint(1, 4)):
            word = f"w{next(numbers)}"
            kind = draw.choice(["word", "word", "element", "table", "list", "hidden"]) if depth else "word"
            if kind == "word" or inline and kind in ("table", "list"):
                words.extend([word] * seen)
                html += f" {word} "
            elif kind == "element":
                tag = draw.choice(["span", "b", "i"] if inline else blocks)
                html += f"<{tag} class='hidden'>{make(depth - 1, inline or tag in ('p', 'h2', 'pre', 'span', 'b', 'svg'), seen)}</{tag}>"
            elif kind == "table":
                cells = ["<td>" + make(depth - 1, True, seen) + draw.choice(["", "</td>"]) for _ in range(3)]
                html += f"<table><tr>{cells[0]}{cells[1]}<tr>{cells[2]}</table>"
            elif kind == "list":
                html += "<ul>" + "".join("<li>" + make(depth - 1, False, seen) for _ in range(2)) + "</ul>"
            else:
                html += f"<{draw.choice(['span hidden', 'span style=display:none'])}>{make(depth - 1, True, False)}</span>"
        return html

    for _ in range(500):
        numbers, words = iter(range(10_000)), []
        page = make(4, False, True)
        assert [word for word in visible_text(page).split() if word not in ("-",)] == words, page
