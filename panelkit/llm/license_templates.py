"""Notices by which common licences are granted, as their publishers word them."""

TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is licensed under CC0 1.0 Universal.",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "has waived all copyright and related or neighboring rights to this work",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under "
        "copyright law, including all related and neighboring rights, to the extent allowed by law.",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v. 2.0 which is available at",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v2.0 which accompanies this distribution",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
    ],
}

# Licence, the word before "General Public License", and version.
_GNU = [
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library ", "2"),
    ("LGPL-2.0", "Lesser ", "2"),
    ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"),
    ("AGPL-3.0", "Affero ", "3"),
]
for _name, _kind, _version in _GNU:
    _terms = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{_kind}General Public License"
    )
    TEMPLATES.setdefault(_name, []).extend(
        [
            f"This work is licensed under the GNU {_kind}General Public License, version {_version}.",
            f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, or (at "
            "your option) any later version.",
            f"{_terms} as published by the Free Software Foundation, version {_version} of the License.",
            f"{_terms} version {_version} as published by the Free Software Foundation.",
        ]
    )

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in _CREATIVE_COMMONS.items():
    for _version, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC {_short} {_version}.",
            f"This work is licensed under a Creative Commons {_long} {_version} {_scope} License.",
        ]

#: Words that tell licences with nearly the same notice apart, besides all words with a digit.
TELLING_WORDS = frozenset(
    "affero lesser nc nd sa noncommercial noderivatives noderivs sharealike share derivative derivs".split()
)
#: The same for two words in a row; "library" alone may just be what the notice is about.
TELLING_PAIR = ("library", "general")
