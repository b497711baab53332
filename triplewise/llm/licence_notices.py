"""Licence notices as public texts state them, and the short names that people use for them."""

#: Label, SPDX identifier and usual short names.
NAMES = [
    ("apache-2.0", "Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License", "ALv2"]),
    ("mit", "MIT", ["MIT License", "MIT Licence", "MIT/X11 License"]),
    ("isc", "ISC", ["ISC License"]),
    ("bsd", "BSD", ["BSD License", "BSD-style License"]),
    ("bsd-2-clause", "BSD-2-Clause", ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"]),
    ("bsd-3-clause", "BSD-3-Clause", ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"]),
    ("gpl-2.0", "GPL-2.0", ["GNU General Public License, Version 2", "GNU General Public License v2", "GPL Version 2", "GPL v2", "GPLv2"]),
    ("gpl-3.0", "GPL-3.0", ["GNU General Public License, Version 3", "GNU General Public License v3", "GPL Version 3", "GPL v3", "GPLv3"]),
    ("lgpl", "LGPL", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPLv2", "LGPLv3"]),
    ("agpl-3.0", "AGPL-3.0", ["GNU Affero General Public License", "GNU AGPL", "AGPLv3"]),
    ("mpl-2.0", "MPL-2.0", ["Mozilla Public License", "MPL 2.0", "MPLv2"]),
    ("bsl-1.0", "BSL-1.0", ["Boost Software License"]),
    ("unlicense", "Unlicense", ["The Unlicense"]),
    ("zlib", "Zlib", ["zlib License"]),
    ("cc0-1.0", "CC0-1.0", ["CC0 1.0", "Creative Commons Zero"]),
    ("cc-by-4.0", "CC-BY-4.0", ["CC BY 4.0", "Creative Commons Attribution 4.0"]),
    ("cc-by-sa", "CC-BY-SA", ["CC BY-SA", "Creative Commons Attribution-ShareAlike"]),
    ("cc-by-nc", "CC-BY-NC", ["CC BY-NC", "Creative Commons Attribution-NonCommercial"]),
    ("cc-by-nd", "CC-BY-ND", ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"]),
]

#: Label and wording of whole notices; a text must hold the phrases in square brackets.
NOTICES = [
    ("mit", """[Permission is hereby granted, free of charge, to any person obtaining a copy of this software] and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""),
    ("isc", """[Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted], provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """[Redistribution and use in source and binary forms], with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer."""),
    ("bsd-3-clause", """[Redistribution and use in source and binary forms], with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote products
derived from this software] without specific prior written permission."""),
    ("apache-2.0", """[Licensed under the Apache License, Version 2.0] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("gpl-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the [GNU General
Public License as published by the Free Software Foundation; either version 2] of the License, or (at your option) any later version."""),
    ("gpl-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General
Public License as published by the Free Software Foundation, either version 3] of the License, or (at your option) any later version."""),
    ("mpl-2.0", """This Source Code Form is [subject to the terms of the Mozilla Public License], v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("bsl-1.0", """[Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software]
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software"""),
    ("unlicense", """[This is free and unencumbered software released into the public domain]. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. [The origin of this software must not be misrepresented]; you must not claim that you wrote the original software."""),
]

#: Words that may stand between a denial and the name of a licence, as in "not released under the terms of the".
LINKS = "a an any available be by covered distributed gnu in licenced licensed of offered provided published released terms the to under".split()
#: The last words of denials; "isn't" is read as two words.
DENIALS = "longer never not t isn’t aren’t wasn’t".split()
