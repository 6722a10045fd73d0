"""Labelled blocks of made-up web pages, from which the main-text tree learns.

One line is one block, marked ``+`` if it is main text and ``-`` if not; lines marked ``.`` only
open or close elements. ``{n}`` stands for n words. The pages differ in how much their markup says:
the last ones name nothing, so that only words and links tell.
"""

PAGES = [
    """
    .<body><nav><ul>
    -<li><a href="/">{1}</a></li>
    -<li><a href="/a">{1}</a></li>
    -<li><a href="/b">{2}</a></li>
    .</ul></nav><main><article>
    +<h1>{7}</h1>
    +<p>{3}</p>
    +<p>{55}</p>
    +<p>{8} <a href="/c">{2}</a> {31}</p>
    +<p>{1}</p>
    +<blockquote>{14}</blockquote>
    +<ul><li>{4}</li>
    +<li><a href="/d">{3}</a></li></ul>
    +<p><a href="/e">{5}</a></p>
    +<p>{2}</p>
    +<p>{72}</p>
    +<p><a href="/h">{2}</a></p>
    +<p>{4}</p>
    .</article></main><aside>
    -<h2>{2}</h2>
    -<p>{40}</p>
    -<p><a href="/f">{9}</a></p>
    .</aside><footer>
    -<p>{6}</p>
    -<p>{38} <a href="/g">{2}</a></p>
    .</footer></body>
    """,
    """
    .<body><header>
    -<a href="/">{2}</a> {4}
    .</header>
    -<div class="cookie-notice">{33} <a href="/p">{1}</a></div>
    -<div class="ad">{12}</div>
    .<div class="post"><header>
    +<h1>{9}</h1>
    .</header><div class="entry-content">
    +<p>{2}</p>
    +<p>{61}</p>
    +<h2>{3}</h2>
    +<p>{26}</p>
    +<p>{5}</p>
    .</div><div class="share">
    -<a href="#">{1}</a> <a href="#">{1}</a>
    .</div></div><section id="comments">
    -<h3>{2}</h3>
    -<p>{44}</p>
    -<p>{6}</p>
    -<p>{19}</p>
    .<form>
    -<label>{2}</label>
    -<button>{1}</button>
    .</form></section></body>
    """,
    """
    .<body><form id="page"><div class="sidebar-left">
    -<p>{24}</p>
    -<p>{3}</p>
    .</div><article>
    +<h1>{5}</h1>
    +<p>{90}</p>
    +<p>{11}</p>
    -<div class="newsletter">{21}</div>
    +<p>{47}</p>
    .</article></form></body>
    """,
    """
    .<body><div>
    -<a href="/">{1}</a> <a href="/a">{1}</a> <a href="/b">{1}</a>
    .</div><div>
    +<h1>{6}</h1>
    +<p>{48}</p>
    +<p>{9}</p>
    +<p>{35} <a href="/c">{3}</a></p>
    +<p>{64}</p>
    .</div><div>
    -<p><a href="/d">{4}</a></p>
    -<p><a href="/e">{6}</a></p>
    -<p><a href="/f">{5}</a></p>
    -<p>{3}</p>
    .</div></body>
    """,
    """
    .<body><table><tr>
    -<td><a href="/">{2}</a></td>
    -<td><a href="/a">{1}</a></td>
    -<td>{2}</td>
    .</tr></table><table><tr>
    +<td><h2>{8}</h2>
    +<p>{77}</p>
    +<p>{29}</p>
    +<p>{12}</p>
    +<p>{41}</p>
    .</td></tr></table>
    -<p>{2} <a href="/b">{3}</a></p>
    -<p>{4}</p>
    .</body>
    """,
    """
    .<article>
    +<p>{1}</p>
    .</article>
    """,
    """
    .<article>
    +<p>{35}</p>
    .</article>
    """,
    """
    .<main>
    +<p><a href="/a">{3}</a></p>
    +<p>{3}</p>
    .</main>
    """,
    """
    +<p>{58}</p>
    """,
    """
    .<body><div>
    -<p>{3}</p>
    -<p><a href="/a">{1}</a> <a href="/b">{1}</a></p>
    .</div><div>
    +<h1>{4}</h1>
    +<p>{52}</p>
    +<h2>{2}</h2>
    +<p>{33}</p>
    +<p>{17} <a href="/c">{1}</a></p>
    .</div><div>
    -<p><a href="/d">{8}</a></p>
    -<p><a href="/e">{11}</a></p>
    -<p><a href="/f">{9}</a> {2}</p>
    -<p>{4}</p>
    .</div></body>
    """,
    """
    .<body>
    -<div>{2} <a href="/">{2}</a></div>
    +<h1>{5}</h1>
    +<p>{39}</p>
    +<p>{18}</p>
    +<h3>{3}</h3>
    +<p>{60}</p>
    -<p><a href="/a">{12}</a></p>
    -<p><a href="/b">{7}</a></p>
    -<div>{5}</div>
    .</body>
    """,
]
