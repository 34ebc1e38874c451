"""Phrases and notice templates used for license detection."""

# License names that count as a mention wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Keyed by label: common one-line notices and a distinctive excerpt from the license text or standard header.
_SOFTWARE_NOTICES = {
    "agpl": [
        "Licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "gpl": [
        "Licensed under the GNU General Public License",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

_RESERVED_OR_WAIVED_NOTICES = {
    "all-rights-reserved": [
        "All rights reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
    ],
    "cc0": [
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights",
    ],
}

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# (label, text) pairs. Software license labels are also the prefixes of their SPDX identifiers.
TEMPLATES = (
    *(
        (label, text)
        for label, texts in (_SOFTWARE_NOTICES | _RESERVED_OR_WAIVED_NOTICES).items()
        for text in texts
    ),
    *((label, f"SPDX-License-Identifier: {label}") for label in _SOFTWARE_NOTICES),
    *(
        (f"cc-{abbrev}", f"CC {abbrev} {version}")
        for abbrev in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
    *(
        (f"cc-{abbrev}", f"Creative Commons {name} 4.0 International")
        for abbrev, name in _CREATIVE_COMMONS.items()
    ),
)
