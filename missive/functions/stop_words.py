"""The English stop-word list that TF-IDF drops after tokenizing.

These are the 292 distinct words the original TF-IDF job filters, in
alphabetical order.  They are matched against terms after the deleting
tokenizer has run, so "can't" is dropped (as "cant") while "don't" stays
(as "dont").  The misspellings "amoungst" and "thickv" are part of the
list and are kept on purpose: they decide which terms get scores.
"""

STOP_WORDS_TEXT = """
a about above across after afterwards again against all almost alone along already also although
always am among amongst amoungst an and another any anyhow anyone anything anyway anywhere are
around as at back be became because become becomes becoming been before beforehand behind being
below beside besides between beyond bill both bottom but by can cannot cant co con could couldnt de
do done down due during each eg eight either else elsewhere empty enough etc even ever every
everyone everything everywhere except few find for former formerly found from front full further
get give go had has hasnt have he hence her here hereafter hereby herein hereupon hers herself him
himself his how however ie if in inc indeed interest into is it its itself keep last latter
latterly least less ltd made many may me meanwhile might mill mine more moreover most mostly move
much must my myself name namely neither never nevertheless next no nobody none noone nor not
nothing now nowhere of off often on once one only onto or other others otherwise our ours ourselves
out over own part per perhaps please put rather re same see seem seemed seeming seems serious
several she should show side since sincere so some somehow someone something sometime sometimes
somewhere still such system take than that the their them themselves then thence there thereafter
thereby therefore therein thereupon these they thickv thin this those though through throughout
thru thus to too top toward towards un under until up upon us very via was we well were what
whatever when whence whenever where whereafter whereas whereby wherein whereupon wherever whether
which while whither who whoever whole whom whose why will with within without would yet you your
yours yourself yourselves
"""

STOP_WORDS: tuple[str, ...] = tuple(STOP_WORDS_TEXT.split())
