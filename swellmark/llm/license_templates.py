"""Licence templates in SPDX License List markup.

``<<beginOptional>>...<<endOptional>>`` marks optional text, and ``<<var;name="...";match="...">>`` marks
replaceable text: ``match`` is either ``|``-separated alternatives, or ``.{m,n}`` for any m to n words.
"""

# Phrases that mention a licence. A mention does not imply that the licence applies to the text.
MENTIONS = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

_GRANT = """<<var;name="verb";match="licensed|licenced|released|distributed|published|available">> under
<<beginOptional>>the terms of<<endOptional>> <<var;name="article";match="the|a|an|">>"""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {family}
General Public License as published by the Free Software Foundation, either version {version}
<<beginOptional>>of the License<<endOptional>>, or (at your option) any later version."""

_CREATIVE_COMMONS = """{grant} <<var;name="licence";match="CC BY {short}|Creative Commons Attribution {long}">>
<<beginOptional>>License<<endOptional>> <<beginOptional>>version<<endOptional>> 4.0"""

_BULLET = '<<var;name="bullet";match=".{0,1}">>'
_HOLDER = '<<var;name="holder";match=".{1,20}">>'

_BSD = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY <<var;name="express";match="EXPRESS|EXPRESSED">> OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS
OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = f"""{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Creative Commons conditions beyond attribution, mapped from abbreviation to full name.
_CONDITIONS = {
    "": "",
    "-sa": "ShareAlike",
    "-nd": "NoDerivatives",
    "-nc": "NonCommercial",
    "-nc-sa": "NonCommercial ShareAlike",
    "-nc-nd": "NonCommercial NoDerivatives",
}

# (label, template) pairs covering both full licence texts and standard licence notices.
TEMPLATES = (
    ("mit", _MIT),
    ("mit", f'{_GRANT} MIT <<var;name="licence";match="License|Licence">>'),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD % ""),
    ("bsd-3-clause", _BSD % _NO_ENDORSEMENT),
    (
        "apache-2.0",
        f"{_GRANT} Apache License, <<beginOptional>>Version<<endOptional>> 2.0",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", f"{_GRANT} <<beginOptional>>Creative Commons<<endOptional>> CC0 1.0"),
    ("all-rights-reserved", "All rights reserved."),
    (
        "gpl-2.0",
        f'{_GRANT} GNU General Public License, <<var;name="version";match="version 2|v2">>',
    ),
    (
        "gpl-3.0",
        f'{_GRANT} GNU General Public License, <<var;name="version";match="version 3|v3">>',
    ),
    ("gpl-2.0-or-later", _GNU_NOTICE.format(family="", version="2")),
    ("gpl-3.0-or-later", _GNU_NOTICE.format(family="", version="3")),
    ("lgpl-2.1-or-later", _GNU_NOTICE.format(family="Lesser", version="2.1")),
    ("lgpl-3.0-or-later", _GNU_NOTICE.format(family="Lesser", version="3")),
    ("agpl-3.0-or-later", _GNU_NOTICE.format(family="Affero", version="3")),
    *(
        (
            f"cc-by{suffix}-4.0",
            _CREATIVE_COMMONS.format(grant=_GRANT, short=suffix, long=full_name),
        )
        for suffix, full_name in _CONDITIONS.items()
    ),
)
