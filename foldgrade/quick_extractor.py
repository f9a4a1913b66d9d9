"""A Perl fast path for :mod:`foldgrade.sample_extractor`, with the same arguments, output and exit codes.

The extractor is launched once per structure, and Python's startup takes several times as long as computing
a typical contact map. Perl starts in a fraction of that time. This script handles files whose coordinates
have the PDB format's three decimal places, using exact integer arithmetic in thousandths of an angstrom.
For any other file, or any key that isn't a path in the store, it falls back to the Python extractor, whose
command is passed as the leading arguments, terminated by ``--``.
"""

PERL_SCRIPT = r"""
my @general;
push @general, shift until $ARGV[0] eq '--';
shift;

my ($file, $fetches) = (\*STDIN, @ARGV == 3 && $ARGV[0] eq '--store');
if ($fetches) {
    my $path = "$ARGV[1]/$ARGV[2]";
    undef $file;
    "/$ARGV[2]/" !~ m{/\.{0,2}/} && -f $path && open($file, '<', $path) or exec @general, @ARGV or exit 127;
} elsif ($ARGV[-1] eq 'missing') {
    exit 2;
}
binmode $file;
my $text = do { local $/; <$file> };

sub hand_over {
    open(my $pipe, '|-', @general, @ARGV) or exit 127;
    binmode $pipe;
    print $pipe $text unless $fetches;
    close $pipe;
    kill $? & 127, $$ if $? & 127;
    exit $? >> 8;
}

my %found;
my $end = index "\n$text", "\nENDMDL";
my $model = $end < 0 ? $text : substr $text, 0, $end;
# Columns count characters, which are bytes only in ASCII.
hand_over if $model =~ /[^\0-\x7f]/ && $model =~ /^ATOM.{0,49}[^\0-\x7f]/m;
while ($model =~ /^ATOM.{8}(CA..|.CA.|..CA).{5}(.)(.{4})(.)...(.{8})(.{8})(.{8})/mg) {
    my ($name, $chain, $number, $insertion, $point) = ($1, $2, $3, $4, "$5,$6,$7,");
    next if $name !~ /\A[ \t-\r]*CA[ \t-\r]*\z/ || "$number$point" =~ /[^-+.,0-9eE \t-\r]/;
    "$chain$insertion$number,$point" =~ /\A[ -~]{2} *-?\d+,(?: *-?\d+\.\d{3},){3}\z/ or hand_over;
    $point =~ tr/.//d;
    $found{sprintf '%s%05d%s', $chain, $number + 1000, $insertion} ||= $point;
}

my (@x, @y, @z);
for (@found{sort keys %found}) {
    my ($x, $y, $z) = split /,/;
    push @x, 0 + $x;
    push @y, 0 + $y;
    push @z, 0 + $z;
}
exit 1 unless @x;

my @rows = ('0 ' x $#x . "0\n") x @x;
my @near;
for my $i (sort { $x[$a] <=> $x[$b] } 0 .. $#x) {
    my ($x, $y, $z, $dx, $dy, $dz) = ($x[$i], $y[$i], $z[$i]);
    shift @near while @near && $x - $x[$near[0]] > 8_000;
    for my $j (@near) {
        $dx = $x - $x[$j], $dy = $y - $y[$j], $dz = $z - $z[$j];
        next if $dx * $dx + $dy * $dy + $dz * $dz > 64_000_000;
        substr $rows[$i], 2 * $j, 1, '1';
        substr $rows[$j], 2 * $i, 1, '1';
    }
    push @near, $i;
}
print @rows;
"""
