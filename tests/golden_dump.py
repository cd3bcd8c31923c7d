"""A small hand-written forum dump with known answers.

All rows are made up for the tests; '|' stands for a tab.  The answer
bodies decode to '<p>hi</p>', 'a\U0001F600é', '' and 'yes'.
"""

from __future__ import annotations

import gzip
import os

POSTS = """\
"Id"|(rest of header is ignored)
10|1|2020-01-02 10:00:00|5|40|PHA+cTwvcD4=|1|2020-02-01 00:00:00|Why?|<spark><sql>|2|5|1|NULL
11|1|2020-01-03 10:00:00|-1|7|PHA+cTwvcD4=|2|2020-02-01 00:00:00|"How"?|<c++>|2|1|0|2020-03-08 02:30:00
12|1|NULL|0|1|PHA+cTwvcD4=|-1|2020-02-01 00:00:00|Old|<meta>|0|1|0|NULL
13|1|2020-01-04 10:00:00|0|1|PHA+cTwvcD4=|-1|2020-02-01 00:00:00|Rules|<meta>|0|0|0|NULL
20|2|2020-01-05 10:00:00|3|0|PHA+aGk8L3A+|2|2020-02-01 00:00:00|NULL|NULL|0|2|0|NULL
21|2|2020-01-09 10:00:00|1|0|YfCfmIDDqQ==|2|2020-02-01 00:00:00|NULL|NULL|0|1|0|NULL
22|2|2020-01-06 10:00:00|0|0||NULL|2020-02-01 00:00:00|NULL|NULL|0|1|0|NULL
23|2|2020-01-07 10:00:00|0|0|eWVz|99|2020-02-01 00:00:00|NULL|NULL|0|4|0|NULL
30|5|2020-01-01 09:00:00|0|0|dw==|3|2020-02-01 00:00:00|||0|0|0|NULL
"""

COMMENTS = """\
"PostId"|(rest of header is ignored)
20|0|b2s=|2020-01-10 00:00:00|1
21|0|b2s=|2020-01-10 00:00:00|1
11|0|b2s=|2020-01-10 00:00:00|1
10|0|b2s=|2020-01-10 00:00:00|1
10|1|b2s=|2020-01-11 00:00:00|2
10|1|b2s=|2020-01-11 00:00:00|2
12|0|b2s=|2020-01-11 00:00:00|2
22|0|b2s=|2020-01-11 00:00:00|2
23|0|bmljZQ==|2020-01-12 00:00:00|3
23|0|bmljZQ==|2020-01-12 00:01:00|3
23|0|bmljZQ==|2020-01-12 00:02:00|3
23|0|bmljZQ==|2020-01-12 00:03:00|3
10|0|bmljZQ==|2020-01-13 00:00:00|-1
20|0|bmljZQ==|2020-01-13 00:00:00|-1
10|0|bmljZQ==|2020-01-14 00:00:00|0
777|0|bmljZQ==|2020-01-15 00:00:00|4
"""

USERS = """\
"Id"|(rest of header is ignored)
-1|1|2019-01-01 00:00:00|System|2020-02-01 00:00:00|NULL|0|1|2
1|120|2019-02-01 23:59:59|Ash|2020-02-02 08:00:00|likes "quotes"|10|2|1
2|300|NULL|Birch|"|NULL|NULL|3|4
3|15|2019-04-01 12:00:00|Cedar|2020-02-03 08:00:00||3|4|3
4|1|2019-05-01 12:00:00|NULL|2020-02-04 08:00:00|NULL|0|5|5
"""

BADGES = """\
"UserId"|(rest of header is ignored)
1|Helper|2020-01-05 00:00:00|3
1|Helper|2020-01-06 00:00:00|3
1|Editor|2020-01-07 00:00:00|2
2|Helper|NULL|3
2|Editor|2020-01-08 00:00:00|2
-1|Founder|2020-01-01 00:00:00|1
"""

FILES = {"posts.csv": POSTS, "comments.csv": COMMENTS, "users.csv": USERS, "badges.csv": BADGES}


def write_dump(folder: str, gz: bool = False, extra: dict[str, str] | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in FILES.items():
        body = text.replace("|", "\t") + (extra or {}).get(name, "")
        if gz:
            with gzip.open(os.path.join(folder, name + ".gz"), "wt", encoding="utf-8") as f:
                f.write(body)
        else:
            with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
                f.write(body)
    return folder
