"""Wording of common licenses and license notices.

``[[...]]`` may be missing and ``{{name|least-most}}`` stands for that many
words of any kind. Everything else is mandatory; capitals and punctuation do
not count.
"""

# A short phrase that names a license wherever it stands.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [[1.]] Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. [[2.]] Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY {{holder|1-20}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""

TEMPLATES = (
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice [[(including the next paragraph)]] shall be included in all copies or substantial portions of
the Software."""),
    ("isc", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2", _BSD_CLAUSES + _BSD_DISCLAIMER),
    ("bsd-3", _BSD_CLAUSES + """[[3.]] Neither the name of {{holder|1-20}} nor the names of {{owner|1-5}} contributors
may be used to endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_DISCLAIMER),
    ("apache-2", "Licensed under the Apache License, [[Version]] 2.0"),
    ("gpl-2", "GNU General Public License [[as published by the Free Software Foundation]][[; either]] version 2"),
    ("gpl-3", "GNU General Public License [[as published by the Free Software Foundation]][[; either]] version 3"),
    ("lgpl-3", """
GNU Lesser General Public License [[as published by the Free Software Foundation]][[; either]] version 3"""),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc0", "CC0 1.0 [[Universal]]"),
    ("cc-by", "CC BY {{version|1-1}}.0"),
    ("cc-by", "Creative Commons Attribution {{version|1-1}}.0 [[International]] License"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)
