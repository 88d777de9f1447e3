"""Statement workbook layouts and the source and target locations used by the scheduled jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, substring

# The 30 columns expected from senders, and the subset used by the reports.
EXPECTED_COLUMNS = tuple(f"Column{number}" for number in range(1, 31))
CODE_COLUMN = "Column1"
DATE_COLUMN = "Column2"
QUANTITY_COLUMN = "Column3"
AMOUNT_COLUMN = "Column4"

# Characters that senders use instead of spaces in column names.
SPECIAL_CHARACTERS = ("_", "#", "\n")

# The first row holds the title, which starts with the item number. The second row holds the header.
TITLE_ROW = 0
HEADER_ROW = 1
ITEM_NUMBER_LENGTH = 7

# The sheets of a published statement: data rows, original header and row count.
TARGET_SHEETS = ("Sheet1", "Sheet2", "Sheet3")
# In each target sheet, columns 0 to 30 are 20 characters wide.
TARGET_COLUMN_WIDTH = 20
TARGET_SIZED_COLUMNS = 31


@dataclass(frozen=True)
class WorkbookSettings:
    """Deployment-specific settings for the workbook jobs."""

    source_folder: str = "SourceFilePath/SourceFolder"
    target_folder: str = "TargetFilePath/TargetFolder"
    name_text: str = "Report"
    data_sheet: str = "Data"
    code_field: str = "MetaDataCode"


@dataclass(frozen=True)
class SheetLayout:
    """Parsing options for one type of sheet.

    Rows above ``header_row`` are skipped. ``columns`` are matched after the header has been cleaned of
    ``special_characters``, which are regular expressions. A header whose column count differs from
    ``expected_width`` is reported, but still read.
    """

    layout_name: str = "statement"
    header_row: int = HEADER_ROW
    expected_width: int = len(EXPECTED_COLUMNS)
    columns: Sequence[str] = EXPECTED_COLUMNS
    special_characters: Sequence[str] = SPECIAL_CHARACTERS

    @property
    def head_rows(self) -> int:
        """The number of leading rows, from the title through the header."""
        return self.header_row + 1


DEFAULT_SETTINGS = WorkbookSettings()
STATEMENT_LAYOUT = SheetLayout()
# Sender variants: an extra cost centre column, review rows above the header, or a separate notes sheet.
COSTED_STATEMENT_LAYOUT = SheetLayout(columns=(*EXPECTED_COLUMNS, "Cost Centre"))
KNOWN_LAYOUTS = (
    COSTED_STATEMENT_LAYOUT,
    SheetLayout("reviewed", header_row=3, columns=COSTED_STATEMENT_LAYOUT.columns),
    SheetLayout("notes", expected_width=2, columns=("Topic", "Review Note")),
)


def item_number(title_cells: Column) -> Column:
    """Extract the item number from a title row, or return null if the row or its first cell is missing."""
    return substring(get(title_cells, 0), 1, ITEM_NUMBER_LENGTH)
