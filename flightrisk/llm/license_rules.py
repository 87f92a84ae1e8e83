"""Signatures of software and content licenses.

A rule per line: ``label kind keyword: pattern``. Patterns read a text's lower-case
words with one space between them, so "Apache License, Version 2.0" is
"apache license version 2 0". They match whole words only. A text without
the keyword isn't searched for the pattern; ``_`` stands for a space in it.
"""

from __future__ import annotations

from typing import NamedTuple

#: Kinds of evidence, strongest first, with the confidence that each gives.
KINDS = {"tag": 1.0, "text": 0.95, "notice": 0.9, "link": 0.8, "name": 0.6}

RULES = r"""
mit tag identifier_mit: spdx license identifier mit
mit text hereby_granted_free: permission is hereby granted free of charge to any person obtaining a copy of this software
mit text shall_be_included: the above copyright notice and this permission notice shall be included in all copies
mit notice mit_licen: (released|licensed|distributed|available|provided|published) under the( terms of the)? mit licen[cs]e
mit link licenses_mit: opensource org licenses mit( license)?
mit link com_licenses_mit: choosealicense com licenses mit
mit link mit_license: mit license (org|txt|md)
mit name mit: (the )?(expat|x11)? ?mit licen[cs]e
mit name expat: expat licen[cs]e
mit-0 tag identifier_mit_0: spdx license identifier mit 0
mit-0 name no_attribution: mit no attribution licen[cs]e
x11 tag identifier_x11: spdx license identifier x11
x11 name x11: x11 licen[cs]e
x11 name x_consortium: x consortium licen[cs]e
apache-2.0 tag identifier_apache: spdx license identifier apache 2 0
apache-2.0 text you_may_not_use_this: you may not use this (file|work) except in compliance with the license
apache-2.0 text grants_to_you: each contributor hereby grants to you a perpetual worldwide non exclusive no charge
apache-2.0 notice apache: (released|licensed|distributed|available) under the( terms of the)? apache licen[cs]e version 2( 0)?
apache-2.0 link apache_org: apache org licenses license 2 0( txt| html)?
apache-2.0 link licenses_apache: opensource org licenses apache 2 0
apache-2.0 name apache: apache( software)? licen[cs]e( version| v)? ?2( 0)?
apache-2.0 name asl: asl 2 0
apache-2.0 name al2: al2 0
apache-1.1 tag identifier_apache_1: spdx license identifier apache 1 1
apache-1.1 name apache: apache( software)? licen[cs]e( version| v)? 1 1
apache-1.0 tag identifier_apache_1_0: spdx license identifier apache 1 0
apache-1.0 name apache: apache( software)? licen[cs]e( version| v)? 1 0
gpl-3.0 tag identifier_gpl_3: spdx license identifier gpl 3 0( only| or later)?
gpl-3.0 text the_gnu_general_public_license_is_a: the gnu general public license is a free copyleft license for software and other kinds of works
gpl-3.0 notice general_public: gnu general public licen[cs]e( as published by the free software foundation)?( either)?( version| v) ?3( 0)?
gpl-3.0 link gpl_3: gnu org licenses gpl 3 0( html| txt)?
gpl-3.0 name gpl: (gnu )?gpl ?(version |v )?3( 0)?( only| or later)?
gpl-3.0 name gplv3: (gnu )?gplv3( 0)?
gpl-2.0 tag identifier_gpl_2: spdx license identifier gpl 2 0( only| or later)?
gpl-2.0 text freedom_to_share: the licenses for most software are designed to take away your freedom to share and change it
gpl-2.0 notice general_public: gnu general public licen[cs]e( as published by the free software foundation)?( either)?( version| v) ?2( 0)?
gpl-2.0 link gpl_2: gnu org licenses (old licenses )?gpl 2 0( html| txt)?
gpl-2.0 name gpl: (gnu )?gpl ?(version |v )?2( 0)?( only| or later)?
gpl-2.0 name gplv2: (gnu )?gplv2( 0)?
gpl-1.0 tag identifier_gpl_1: spdx license identifier gpl 1 0( only| or later)?
gpl-1.0 notice general_public: gnu general public licen[cs]e( version| v) ?1( 0)?
gpl text free_software_you_can: this (program|library|file) is free software you can redistribute it and or modify it under the terms of the gnu
gpl text without_even_the_implied: without even the implied warranty of merchantability or fitness for a particular purpose see the gnu
gpl link copyleft_gpl: gnu org copyleft gpl html
gpl link licenses_gpl: gnu org licenses gpl( html| txt)?
lgpl-3.0 tag identifier_lgpl_3: spdx license identifier lgpl 3 0( only| or later)?
lgpl-3.0 notice lesser: (gnu )?lesser general public licen[cs]e( version| v) ?3( 0)?
lgpl-3.0 link lgpl_3: gnu org licenses lgpl 3 0( html| txt)?
lgpl-3.0 name lgpl: (gnu )?lgpl ?(version |v ?)?3( 0)?
lgpl-2.1 tag identifier_lgpl_2_1: spdx license identifier lgpl 2 1( only| or later)?
lgpl-2.1 notice lesser: (gnu )?lesser general public licen[cs]e( version| v) ?2 1
lgpl-2.1 link lgpl_2: gnu org licenses (old licenses )?lgpl 2 1( html| txt)?
lgpl-2.1 name lgpl: (gnu )?lgpl ?(version |v ?)?2 1
lgpl-2.0 tag identifier_lgpl_2_0: spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.0 notice library_general: (gnu )?library general public licen[cs]e( version| v)? ?2?( 0)?
lgpl name lesser: (gnu )?lesser general public licen[cs]e
agpl-3.0 tag identifier_agpl: spdx license identifier agpl 3 0( only| or later)?
agpl-3.0 text affero: the gnu affero general public license is a free copyleft license
agpl-3.0 notice affero: (gnu )?affero general public licen[cs]e( version| v)? ?3?( 0)?
agpl-3.0 link agpl: gnu org licenses agpl( 3 0)?( html| txt)?
agpl-3.0 name agpl: (gnu )?agpl( v)? ?3( 0)?
agpl-3.0 name agplv3: (gnu )?agplv3
gfdl-1.3 tag identifier_gfdl_1_3: spdx license identifier gfdl 1 3( only| or later)?
gfdl-1.3 notice free_documentation: gnu free documentation licen[cs]e( version| v) ?1 3
gfdl-1.2 tag identifier_gfdl_1_2: spdx license identifier gfdl 1 2( only| or later)?
gfdl-1.2 notice free_documentation: gnu free documentation licen[cs]e( version| v) ?1 2
gfdl link licenses_fdl: gnu org licenses fdl( 1 [123])?( html| txt)?
gfdl name free_documentation: (gnu )?free documentation licen[cs]e
bsd-2-clause tag identifier_bsd_2: spdx license identifier bsd 2 clause
bsd-2-clause link licenses_bsd_2: opensource org licenses bsd 2 clause
bsd-2-clause name bsd: (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)( licen[cs]e)?
bsd-3-clause tag identifier_bsd_3: spdx license identifier bsd 3 clause
bsd-3-clause text endorse_or_promote: may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause link licenses_bsd_3: opensource org licenses bsd 3 clause
bsd-3-clause name bsd: (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)( licen[cs]e)?
bsd-4-clause tag identifier_bsd_4: spdx license identifier bsd 4 clause
bsd-4-clause text all_advertising: all advertising materials mentioning features or use of this software must display
bsd-4-clause name bsd: (bsd 4 clause|4 clause bsd|original bsd|old bsd)( licen[cs]e)?
0bsd tag identifier_0bsd: spdx license identifier 0bsd
0bsd name bsd: (zero clause bsd|bsd zero clause|0 clause bsd)( licen[cs]e)?
0bsd name free_public: free public licen[cs]e 1 0 0
bsd text redistribution_and_use: redistribution and use in source and binary forms with or without modification are permitted
bsd notice bsd: (released|licensed|distributed|available) under (the|a)( terms of the)? bsd( style)? licen[cs]e
bsd name bsd: bsd( style)? licen[cs]e
isc tag identifier_isc: spdx license identifier isc
isc text permission_to_use_copy: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc link licenses_isc: opensource org licenses isc( license)?( txt)?
isc name isc: isc licen[cs]e
mpl-2.0 tag identifier_mpl_2: spdx license identifier mpl 2 0( no copyleft exception)?
mpl-2.0 text subject_to_the_terms: this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 notice mozilla: mozilla public licen[cs]e( version| v)? 2( 0)?
mpl-2.0 link mozilla: mozilla org mpl 2 0|mozilla org en us mpl 2 0
mpl-2.0 name mpl: mpl( version| v)? ?2 0
mpl-1.1 tag identifier_mpl_1_1: spdx license identifier mpl 1 1
mpl-1.1 notice mozilla: mozilla public licen[cs]e( version| v)? 1 1
mpl-1.1 name mpl: mpl( version| v)? ?1 1
mpl-1.0 tag identifier_mpl_1_0: spdx license identifier mpl 1 0
mpl name mozilla: mozilla public licen[cs]e
epl-2.0 tag identifier_epl_2: spdx license identifier epl 2 0
epl-2.0 notice eclipse: eclipse public licen[cs]e( version| v)? ?2 0
epl-2.0 link eclipse: eclipse org legal epl (2 0|v20)( html)?
epl-1.0 tag identifier_epl_1: spdx license identifier epl 1 0
epl-1.0 notice eclipse: eclipse public licen[cs]e( version| v)? ?1 0
epl-1.0 link eclipse: eclipse org legal epl v10( html)?
epl name eclipse: eclipse public licen[cs]e
edl-1.0 name eclipse: eclipse distribution licen[cs]e( version| v)?( 1 0)?
cddl-1.1 tag identifier_cddl_1_1: spdx license identifier cddl 1 1
cddl-1.1 notice common_development: common development and distribution licen[cs]e( version| v)? 1 1
cddl-1.0 tag identifier_cddl_1_0: spdx license identifier cddl 1 0
cddl-1.0 notice common_development: common development and distribution licen[cs]e( version| v)? 1 0
cddl name common_development: common development and distribution licen[cs]e
cpl-1.0 tag identifier_cpl: spdx license identifier cpl 1 0
cpl-1.0 name common_public: common public licen[cs]e( version| v)?( 1 0)?
ipl-1.0 tag identifier_ipl: spdx license identifier ipl 1 0
ipl-1.0 name ibm: ibm public licen[cs]e( version| v)?( 1 0)?
artistic-2.0 tag identifier_artistic_2: spdx license identifier artistic 2 0
artistic-2.0 notice artistic: artistic licen[cs]e( version| v)? 2( 0)?
artistic-1.0 tag identifier_artistic_1: spdx license identifier artistic 1 0( perl| cl8)?
artistic-1.0 notice artistic: artistic licen[cs]e( version| v)? 1( 0)?
artistic name artistic: (clarified )?artistic licen[cs]e
perl name same_terms_as_perl: under the same terms as perl( itself| 5)?
bsl-1.0 tag identifier_bsl: spdx license identifier bsl 1 0
bsl-1.0 text boost: distributed under the boost software license version 1 0
bsl-1.0 link boost: boost org license 1 0( txt)?
bsl-1.0 name boost: boost software licen[cs]e( version| v)?( 1 0)?
busl-1.1 tag identifier_busl: spdx license identifier busl 1 1
busl-1.1 name business: business source licen[cs]e( version| v)?( 1 1)?
zlib tag identifier_zlib: spdx license identifier zlib
zlib text altered_source: altered source versions must be plainly marked as such and must not be misrepresented
zlib name zlib: zlib( libpng)? licen[cs]e
libpng-2.0 tag identifier_libpng: spdx license identifier libpng 2 0
libpng-2.0 name png: (png reference library|libpng) licen[cs]e( version)?( 2)?
unlicense tag identifier_unlicense: spdx license identifier unlicense
unlicense text unencumbered: this is free and unencumbered software released into the public domain
unlicense link unlicense: unlicense org
unlicense name unlicense: the unlicense
wtfpl tag identifier_wtfpl: spdx license identifier wtfpl
wtfpl name do_what_the: do what the (fuck|f k) you want to public licen[cs]e( version 2)?
wtfpl name wtfpl: wtfpl( version 2| v2)?
cc0-1.0 tag identifier_cc0: spdx license identifier cc0 1 0
cc0-1.0 text by_waiving_all: has dedicated the work to the public domain by waiving all of his or her rights
cc0-1.0 notice cc0: (creative commons )?cc0( 1 0)?( universal)?
cc0-1.0 link publicdomain_zero: creativecommons org publicdomain zero( 1 0)?
cc-by-4.0 tag identifier_cc_by_4: spdx license identifier cc by 4 0
cc-by-4.0 notice attribution: creative commons attribution 4 0( international)?( public)?( licen[cs]e)?
cc-by-4.0 link licenses_by_4: creativecommons org licenses by 4 0
cc-by-4.0 name cc_by: cc by 4 0
cc-by-3.0 tag identifier_cc_by_3: spdx license identifier cc by 3 0
cc-by-3.0 notice attribution: creative commons attribution 3 0( unported)?( licen[cs]e)?
cc-by-3.0 link licenses_by_3: creativecommons org licenses by 3 0
cc-by-3.0 name cc_by: cc by 3 0
cc-by-2.5 name cc_by: cc by 2 5
cc-by-2.0 name cc_by: cc by 2 0
cc-by-sa-4.0 tag identifier_cc_by_sa_4: spdx license identifier cc by sa 4 0
cc-by-sa-4.0 notice sharealike: creative commons attribution sharealike 4 0( international)?( licen[cs]e)?
cc-by-sa-4.0 link licenses_by_sa_4: creativecommons org licenses by sa 4 0
cc-by-sa-4.0 name cc_by_sa: cc by sa 4 0
cc-by-sa-3.0 tag identifier_cc_by_sa_3: spdx license identifier cc by sa 3 0
cc-by-sa-3.0 notice sharealike: creative commons attribution sharealike 3 0( unported)?( licen[cs]e)?
cc-by-sa-3.0 link licenses_by_sa_3: creativecommons org licenses by sa 3 0
cc-by-sa-3.0 name cc_by_sa: cc by sa 3 0
cc-by-nc-4.0 tag identifier_cc_by_nc_4: spdx license identifier cc by nc 4 0
cc-by-nc-4.0 notice commercial: creative commons attribution non ?commercial 4 0( international)?( licen[cs]e)?
cc-by-nc-4.0 link licenses_by_nc_4: creativecommons org licenses by nc 4 0
cc-by-nc-4.0 name cc_by_nc: cc by nc 4 0
cc-by-nc-3.0 notice commercial: creative commons attribution non ?commercial 3 0( unported)?( licen[cs]e)?
cc-by-nc-3.0 name cc_by_nc: cc by nc 3 0
cc-by-nc-sa-4.0 tag identifier_cc_by_nc_sa_4: spdx license identifier cc by nc sa 4 0
cc-by-nc-sa-4.0 notice sharealike: creative commons attribution non ?commercial sharealike 4 0( international)?( licen[cs]e)?
cc-by-nc-sa-4.0 link licenses_by_nc_sa_4: creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-4.0 name cc_by_nc_sa: cc by nc sa 4 0
cc-by-nc-sa-3.0 link licenses_by_nc_sa_3: creativecommons org licenses by nc sa 3 0
cc-by-nc-sa-3.0 name cc_by_nc_sa: cc by nc sa 3 0
cc-by-nd-4.0 tag identifier_cc_by_nd_4: spdx license identifier cc by nd 4 0
cc-by-nd-4.0 notice derivatives: creative commons attribution no ?derivatives 4 0( international)?( licen[cs]e)?
cc-by-nd-4.0 name cc_by_nd: cc by nd 4 0
cc-by-nc-nd-4.0 tag identifier_cc_by_nc_nd_4: spdx license identifier cc by nc nd 4 0
cc-by-nc-nd-4.0 notice derivatives: creative commons attribution non ?commercial no ?derivatives 4 0( international)?( licen[cs]e)?
cc-by-nc-nd-4.0 link licenses_by_nc_nd_4: creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-4.0 name cc_by_nc_nd: cc by nc nd 4 0
cc name creative_commons: (a |the )?creative commons( attribution)? licen[cs]e
public-domain notice public_domain: (is|are|was|were|been)( hereby)?( dedicated| released| placed)?( to| into| in) the public domain
public-domain link publicdomain_mark: creativecommons org publicdomain mark( 1 0)?
odbl-1.0 tag identifier_odbl: spdx license identifier odbl 1 0
odbl-1.0 link licenses_odbl: opendatacommons org licenses odbl( 1 0)?
odbl-1.0 name open_database: (odc )?open database licen[cs]e( version| v)?( 1 0)?
odc-by-1.0 tag identifier_odc_by: spdx license identifier odc by 1 0
odc-by-1.0 name open_data_commons: open data commons attribution licen[cs]e( version| v)?( 1 0)?
pddl-1.0 tag identifier_pddl: spdx license identifier pddl 1 0
pddl-1.0 name open_data_commons: open data commons public domain dedication( and)? licen[cs]e
ogl-uk-3.0 name open_government: open government licen[cs]e( version| v)? ?3( 0)?
eupl-1.2 tag identifier_eupl_1_2: spdx license identifier eupl 1 2
eupl-1.2 name european_union: european union public licen[cs]e( version| v)?( 1 2)?
eupl-1.1 tag identifier_eupl_1_1: spdx license identifier eupl 1 1
cecill-2.1 tag identifier_cecill_2_1: spdx license identifier cecill 2 1
cecill name cecill: cecill( free software)? licen[cs]e( agreement)?
psf-2.0 tag identifier_p: spdx license identifier (psf|python) 2 0
psf-2.0 name python: python software foundation licen[cs]e( version 2)?
php-3.01 tag identifier_php: spdx license identifier php 3 01
php-3.01 name php: php licen[cs]e( version| v)?( 3 01)?
ruby tag identifier_ruby: spdx license identifier ruby
ruby name ruby: ruby licen[cs]e|same (terms|license) as ruby
postgresql tag identifier_postgresql: spdx license identifier postgresql
postgresql name postgresql: postgresql licen[cs]e
openssl tag identifier_openssl: spdx license identifier openssl
openssl name openssl: openssl( ssleay)? licen[cs]e
curl tag identifier_curl: spdx license identifier curl
ncsa tag identifier_ncsa: spdx license identifier ncsa
ncsa name illinois: university of illinois( ncsa)? open source licen[cs]e
afl-3.0 tag identifier_afl: spdx license identifier afl 3 0
afl-3.0 name academic_free: academic free licen[cs]e( version| v)?( 3 0)?
osl-3.0 tag identifier_osl: spdx license identifier osl 3 0
osl-3.0 name open_software: open software licen[cs]e( version| v)?( 3 0)?
ms-pl tag identifier_ms_pl: spdx license identifier ms pl
ms-pl name microsoft: microsoft public licen[cs]e
ms-rl tag identifier_ms_rl: spdx license identifier ms rl
ms-rl name microsoft: microsoft reciprocal licen[cs]e
ofl-1.1 tag identifier_ofl: spdx license identifier ofl 1 1
ofl-1.1 link sil_org: scripts sil org ofl
ofl-1.1 name open_font: (sil )?open font licen[cs]e( version| v)?( 1 1)?
upl-1.0 tag identifier_upl: spdx license identifier upl 1 0
upl-1.0 name universal_permissive: universal permissive licen[cs]e( version| v)?( 1 0)?
sspl-1.0 tag identifier_sspl: spdx license identifier sspl 1 0
sspl-1.0 name server_side: server side public licen[cs]e( version| v)?( 1)?
elastic-2.0 tag identifier_elastic: spdx license identifier elastic 2 0
elastic-2.0 name elastic: elastic licen[cs]e( version| v)? ?2( 0)?
blueoak-1.0.0 tag identifier_blueoak: spdx license identifier blueoak 1 0 0
blueoak-1.0.0 name blue_oak: blue oak model licen[cs]e( 1 0 0)?
mulanpsl-2.0 tag identifier_mulanpsl: spdx license identifier mulanpsl 2 0
mulanpsl-2.0 name mulan: mulan p(ermissive s(oftware )?l(icense)?|sl)( v2| version 2)?
w3c tag identifier_w3c: spdx license identifier w3c( 20150513)?
w3c name w3c: w3c software( notice and)?( document)? licen[cs]e
unicode-dfs-2016 tag identifier_unicode: spdx license identifier unicode dfs 2016
openrail name rail: (creativeml |bigscience |bigcode )?open ?rail( m)?( licen[cs]e)?
llama name llama: llama [0-9]( [0-9])? community licen[cs]e( agreement)?
proprietary notice all_rights: all rights reserved (unauthorized|no part)
proprietary text proprietary_and_confidential: proprietary and confidential
"""


class Rule(NamedTuple):
    """One signature. A lower ``rank`` is stronger evidence; ``base`` rules are never suppressed."""

    label: str
    kind: str
    rank: int
    keyword: str
    pattern: str
    base: bool = False


def parse_rules(lines: str) -> list[Rule]:
    """Rules from lines of ``label kind keyword: pattern``."""
    rules = []
    for line in filter(None, map(str.strip, lines.splitlines())):
        head, pattern = line.split(": ", 1)
        label, kind, keyword = head.split(" ")
        rules.append(Rule(label, kind, list(KINDS).index(kind), keyword.replace("_", " "), pattern))
    return rules


#: Phrases that always count, whatever else is found in the same place.
BASE_RULES = [
    Rule("mit", "name", len(KINDS) - 1, "mit license", "mit license", True),
    Rule("apache", "name", len(KINDS) - 1, "apache license", "apache license", True),
    Rule("gpl", "name", len(KINDS) - 1, "general public license", "general public license", True),
]
